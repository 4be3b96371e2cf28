-- include: ledger
SELECT r.txid, r.output_index, r.address, r.value, r.time FROM receipts r
WHERE NOT EXISTS (SELECT 1 FROM ledger_in i
                  WHERE i.prev_txid = r.txid AND i.prev_index = r.output_index)
