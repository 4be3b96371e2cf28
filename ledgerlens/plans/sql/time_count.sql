-- include: ledger
SELECT time, count(*) AS count FROM receipts GROUP BY time
