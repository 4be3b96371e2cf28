-- include: ledger
d AS (SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst),
c AS (SELECT in_degree, count(*) AS n_vertices FROM d GROUP BY in_degree)
SELECT CAST(row_number() OVER (ORDER BY n_vertices DESC, in_degree) AS INTEGER) AS rank,
       in_degree, n_vertices
FROM c ORDER BY n_vertices DESC, in_degree LIMIT 10
