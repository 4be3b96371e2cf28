-- include: ledger
SELECT address AS id, address AS name, sum(value) AS value
FROM (SELECT src AS address, value FROM edges UNION ALL SELECT dst, value FROM edges)
GROUP BY address
