-- include: ledger
SELECT * FROM transfers
