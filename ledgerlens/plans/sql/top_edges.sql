-- include: ledger
SELECT CAST(row_number() OVER (ORDER BY value DESC, src, dst) AS INTEGER) AS rank, src, dst, value
FROM edges ORDER BY value DESC, src, dst LIMIT 10
