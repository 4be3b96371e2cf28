-- include: blocks
valid_txids AS (
  SELECT DISTINCT txid FROM transactions WHERE raw_text IS NULL AND txid IS NOT NULL
),
batches AS (SELECT batch FROM blocks UNION SELECT batch FROM transactions),
m AS (SELECT batch, unnest(tx) AS txid FROM block_archive)
SELECT b.batch,
  (SELECT count(*) FROM block_archive a WHERE a.batch = b.batch) AS n_blocks,
  (SELECT count(*) FROM m WHERE m.batch = b.batch) AS n_listed,
  (SELECT count(*) FROM m WHERE m.batch = b.batch AND m.txid IN (SELECT txid FROM valid_txids)) AS n_found,
  (SELECT count(*) FROM transactions t WHERE t.batch = b.batch) AS n_tx_rows,
  (SELECT count(*) FROM transactions t WHERE t.batch = b.batch
     AND NOT (t.raw_text IS NULL AND t.txid IS NOT NULL)) AS n_rejected,
  (SELECT count(*) FROM blocks k WHERE k.batch = b.batch
     AND NOT (k.raw_text IS NULL AND k.hash IS NOT NULL AND k.time IS NOT NULL)) AS n_block_rejects
FROM batches b
