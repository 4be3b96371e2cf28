-- include: ledger
own AS (
  SELECT txid, vin, vout FROM tx_archive
  WHERE len(vin) > 0 AND len(list_filter(vin, lambda x: x.txid IS NULL)) = 0
),
worth AS (
  SELECT txid, idx - 1 AS at, o.value AS value
  FROM (SELECT txid, unnest(vout) AS o, unnest(generate_series(1, len(vout))) AS idx FROM tx_archive)
  UNION ALL
  SELECT l.txid, CAST(v.key AS INTEGER), CASE WHEN CAST(json_extract(v.value, '$.addresses') AS VARCHAR) <> '["n/a"]'
         THEN CAST(json_extract_string(v.value, '$.value') AS DECIMAL(20,8)) END
  FROM shard_latest l, json_each(l.rec, '$.vout') v
  WHERE l.txid NOT IN (SELECT txid FROM tx_archive)
),
spent AS (
  SELECT o.txid, count(*) AS n_inputs, count(*) - count(w.value) AS n_unknown,
         CAST(coalesce(sum(w.value), 0) AS DECIMAL(30,8)) AS value_in
  FROM (SELECT txid, unnest(vin) AS i FROM own) o LEFT JOIN worth w ON w.txid = o.i.txid AND w.at = o.i.vout
  GROUP BY o.txid
),
paid AS (
  SELECT txid, CASE WHEN vout IS NOT NULL AND len(list_filter(vout, lambda x: x.value IS NULL)) = 0
                    THEN CAST(coalesce(list_sum(list_transform(vout, lambda x: x.value)), 0) AS DECIMAL(30,8)) END AS value_out
  FROM own
)
SELECT txid, n_inputs, n_unknown, value_in, value_out,
       CASE WHEN n_unknown = 0 THEN value_in - value_out END AS fee
FROM spent JOIN paid USING (txid)
