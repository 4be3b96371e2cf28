-- include: ledger
d AS (SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src),
c AS (SELECT out_degree, count(*) AS n_vertices FROM d GROUP BY out_degree)
SELECT CAST(row_number() OVER (ORDER BY n_vertices DESC, out_degree) AS INTEGER) AS rank,
       out_degree, n_vertices
FROM c ORDER BY n_vertices DESC, out_degree LIMIT 10
