-- include: ledger
t AS (SELECT src AS address, count(*) AS count FROM transfers GROUP BY src)
SELECT row_number() OVER (ORDER BY count DESC, address) AS rank, address, count FROM t
