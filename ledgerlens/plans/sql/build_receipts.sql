-- include: ledger
SELECT * FROM receipts
