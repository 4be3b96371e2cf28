-- include: ledger
SELECT time - (((time % 60) + 60) % 60) AS minute, count(*) AS count FROM receipts GROUP BY minute
