lines AS (
  SELECT shard, line, body, json_valid(body) AND json_type(body) = 'OBJECT' AS ok FROM refined_shards
),
keys AS (
  SELECT l.shard, j.key AS txid FROM lines l, json_each(l.body) j WHERE l.ok
)
SELECT s.shard,
       coalesce((SELECT count(DISTINCT txid) FROM keys k WHERE k.shard = s.shard), 0) AS n_transactions,
       CAST(sum(CASE WHEN s.ok THEN 0 ELSE 1 END) AS BIGINT) AS bad_lines
FROM lines s GROUP BY s.shard
