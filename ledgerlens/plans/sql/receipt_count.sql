-- include: ledger
SELECT address, count(*) AS count FROM receipts GROUP BY address
