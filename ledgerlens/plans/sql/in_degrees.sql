-- include: ledger
SELECT dst AS id, count(*) AS in_degree FROM edges GROUP BY dst
