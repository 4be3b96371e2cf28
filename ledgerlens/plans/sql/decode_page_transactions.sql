-- include: pages
tx AS (
  SELECT page_id, json_extract_string(payload, '$.result.txid') AS txid,
         json_extract(payload, '$.result.vout') AS vout
  FROM parsed_pages
  WHERE status = 'ok' AND method = 'getrawtransaction'
    AND json_extract_string(payload, '$.result.txid') IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY json_extract_string(payload, '$.result.txid')
                             ORDER BY page_id DESC) = 1
)
SELECT tx.txid, CAST(o.key AS INTEGER) AS n,
       CAST(json_extract_string(o.value, '$.value') AS DECIMAL(20,8)) AS value,
       json_extract_string(o.value, '$.scriptPubKey.type') AS type,
       json_extract_string(o.value, '$.scriptPubKey.addresses[0]') AS address,
       CAST(coalesce(json_array_length(o.value, '$.scriptPubKey.addresses'), 0) AS INTEGER) AS n_addresses
FROM tx, json_each(tx.vout) o
