-- include: ledger
SELECT address, sum(value) AS value FROM receipts GROUP BY address
