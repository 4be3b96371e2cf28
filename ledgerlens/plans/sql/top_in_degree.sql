-- include: ledger
d AS (SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst)
SELECT CAST(row_number() OVER (ORDER BY in_degree DESC, id) AS INTEGER) AS rank, id, in_degree
FROM d ORDER BY in_degree DESC, id LIMIT 10
