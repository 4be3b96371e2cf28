-- include: blocks, pages
bounds AS (
  SELECT min(height) AS low, greatest(max(height), (
    SELECT max(TRY_CAST(result AS BIGINT)) FROM parsed_pages WHERE method = 'getblockcount' AND status = 'ok')) AS high
  FROM block_archive
),
missing AS (
  SELECT unnest(generate_series(low, high)) AS height FROM bounds
  EXCEPT SELECT height FROM block_archive
),
run AS (
  SELECT height, height - row_number() OVER (ORDER BY height) AS grp FROM missing
)
SELECT min(height) AS low, max(height) AS high, count(*) AS n_blocks FROM run GROUP BY grp
