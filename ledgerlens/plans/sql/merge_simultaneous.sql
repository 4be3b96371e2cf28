-- include: ledger
SELECT src, dst, sum(value) AS value, time - (((time % 60) + 60) % 60) AS minute
FROM transfers GROUP BY src, dst, minute HAVING sum(value) <> 0
