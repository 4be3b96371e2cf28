-- include: ledger
SELECT txid, CAST(json_extract_string(rec, '$.time') AS BIGINT) AS time,
       json_transform(json_extract(rec, '$.vin'), '[{"txid": "VARCHAR", "vout": "INTEGER"}]') AS vin,
       json_transform(json_extract(rec, '$.vout'),
                      '[{"addresses": ["VARCHAR"], "value": "DECIMAL(20,8)"}]') AS vout,
       shard
FROM shard_latest
