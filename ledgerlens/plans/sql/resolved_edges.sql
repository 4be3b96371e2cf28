-- include: ledger
SELECT src, dst, value FROM edges WHERE src <> 'n/a' AND dst <> 'n/a'
