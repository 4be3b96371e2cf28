-- include: ledger
d AS (SELECT src AS id, count(*) AS out_degree FROM edges GROUP BY src)
SELECT CAST(row_number() OVER (ORDER BY out_degree DESC, id) AS INTEGER) AS rank, id, out_degree
FROM d ORDER BY out_degree DESC, id LIMIT 10
