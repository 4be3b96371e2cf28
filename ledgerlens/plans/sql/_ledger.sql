tx_valid AS (
  SELECT * FROM transactions WHERE raw_text IS NULL AND txid IS NOT NULL
),
tx_archive AS (
  SELECT * FROM tx_valid
  QUALIFY row_number() OVER (PARTITION BY txid
                             ORDER BY fetched_at DESC NULLS LAST, confirmations DESC NULLS LAST) = 1
),
raw_tx AS (
  SELECT txid, time FROM tx_archive WHERE time IS NOT NULL
),
raw_in AS (
  SELECT txid, idx - 1 AS input_index,
         CASE WHEN v.txid IS NULL THEN 'n/a' ELSE v.txid END AS prev_txid,
         CASE WHEN v.txid IS NULL THEN -1 ELSE v.vout END AS prev_index
  FROM (SELECT txid, unnest(vin) AS v, unnest(generate_series(1, len(vin))) AS idx
        FROM tx_archive WHERE time IS NOT NULL)
),
raw_out AS (
  SELECT txid, idx - 1 AS output_index,
         CASE WHEN o.scriptPubKey.addresses IS NULL OR len(o.scriptPubKey.addresses) = 0
              THEN 'n/a' ELSE o.scriptPubKey.addresses[1] END AS address,
         CASE WHEN o.scriptPubKey.addresses IS NULL OR len(o.scriptPubKey.addresses) = 0
              THEN CAST(-1 AS DECIMAL(20,8)) ELSE o.value END AS value
  FROM (SELECT txid, unnest(vout) AS o, unnest(generate_series(1, len(vout))) AS idx
        FROM tx_archive WHERE time IS NOT NULL)
),
shard_rec AS (
  SELECT s.shard, s.line, j.id AS pos, j.key AS txid, j.value AS rec
  FROM refined_shards s, json_each(s.body) j
  WHERE json_valid(s.body) AND json_type(s.body) = 'OBJECT'
),
shard_latest AS (
  SELECT * FROM shard_rec
  QUALIFY row_number() OVER (PARTITION BY txid ORDER BY shard DESC, line DESC, pos DESC) = 1
),
ledger_tx AS (
  SELECT txid, time, 'raw' AS source FROM raw_tx
  UNION ALL
  SELECT txid, CAST(json_extract_string(rec, '$.time') AS BIGINT) AS time, 'shard' AS source
  FROM shard_latest WHERE txid NOT IN (SELECT txid FROM raw_tx)
),
shard_in AS (
  SELECT l.txid, CAST(v.key AS INTEGER) AS input_index,
         json_extract_string(v.value, '$.txid') AS prev_txid,
         CAST(json_extract_string(v.value, '$.vout') AS INTEGER) AS prev_index
  FROM shard_latest l, json_each(l.rec, '$.vin') v
  WHERE l.txid NOT IN (SELECT txid FROM raw_tx)
),
shard_out AS (
  SELECT l.txid, CAST(v.key AS INTEGER) AS output_index,
         coalesce(json_extract_string(v.value, '$.addresses[0]'), 'n/a') AS address,
         CAST(json_extract_string(v.value, '$.value') AS DECIMAL(20,8)) AS value
  FROM shard_latest l, json_each(l.rec, '$.vout') v
  WHERE l.txid NOT IN (SELECT txid FROM raw_tx)
),
ledger_in AS (
  SELECT * FROM raw_in UNION ALL SELECT * FROM shard_in
),
ledger_out AS (
  SELECT o.*, t.time FROM (SELECT * FROM raw_out UNION ALL SELECT * FROM shard_out) o
  JOIN ledger_tx t USING (txid)
),
resolved AS (
  SELECT i.txid, i.input_index, i.prev_txid, i.prev_index, t.time,
         CASE WHEN i.prev_txid = 'n/a' AND i.prev_index = -1 THEN 'coinbase'
              WHEN o.address IS NULL THEN 'missing_parent'
              WHEN o.address = 'n/a' THEN 'no_address'
              ELSE 'resolved' END AS src_status,
         CASE WHEN i.prev_txid = 'n/a' AND i.prev_index = -1 THEN 'n/a'
              WHEN o.address IS NULL THEN 'n/a'
              ELSE o.address END AS sender
  FROM ledger_in i
  JOIN ledger_tx t ON t.txid = i.txid
  LEFT JOIN ledger_out o ON o.txid = i.prev_txid AND o.output_index = i.prev_index
),
transfers AS (
  SELECT r.txid, r.input_index, o.output_index, r.sender AS src, o.address AS dst, o.value,
         o.time, r.src_status
  FROM resolved r JOIN ledger_out o ON o.txid = r.txid
),
receipts AS (
  SELECT txid, output_index, address, value, time FROM ledger_out
),
edges AS (
  SELECT src, dst, value FROM transfers
)
