-- include: ledger
SELECT src AS address, sum(value) AS value FROM transfers GROUP BY src
