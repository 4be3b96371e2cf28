-- include: ledger
SELECT txid, input_index, prev_txid, prev_index, sender, src_status FROM resolved
