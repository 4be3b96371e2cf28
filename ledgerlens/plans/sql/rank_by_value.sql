-- include: ledger
t AS (SELECT address, sum(value) AS value FROM receipts GROUP BY address)
SELECT row_number() OVER (ORDER BY value DESC, address) AS rank, address, value FROM t
