-- include: ledger
t AS (SELECT address, count(*) AS count FROM receipts GROUP BY address)
SELECT row_number() OVER (ORDER BY count DESC, address) AS rank, address, count FROM t
