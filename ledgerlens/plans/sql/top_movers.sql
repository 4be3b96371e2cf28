-- include: ledger
real_edges AS (SELECT * FROM edges WHERE src <> 'n/a' AND dst <> 'n/a'),
t AS (
  SELECT address, sum(value) AS value
  FROM (SELECT src AS address, value FROM real_edges UNION ALL SELECT dst, value FROM real_edges)
  GROUP BY address
)
SELECT CAST(row_number() OVER (ORDER BY value DESC, address) AS INTEGER) AS rank, address, value
FROM t ORDER BY value DESC, address LIMIT 10
