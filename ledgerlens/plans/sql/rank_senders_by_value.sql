-- include: ledger
t AS (SELECT src AS address, sum(value) AS value FROM transfers GROUP BY src)
SELECT row_number() OVER (ORDER BY value DESC, address) AS rank, address, value FROM t
