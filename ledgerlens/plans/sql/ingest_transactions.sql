-- include: ledger
SELECT txid, hash, blockhash, time, blocktime, confirmations, size, vsize, version, locktime,
       vin, vout, batch, fetched_at
FROM tx_archive
