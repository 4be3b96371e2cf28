-- include: ledger
SELECT dst AS address, sum(value) AS value FROM transfers GROUP BY dst
