-- include: blocks
o AS (
  SELECT hash, time, lead(hash) OVER (ORDER BY time, hash) AS next_hash,
         lead(time) OVER (ORDER BY time, hash) AS next_time
  FROM block_archive
)
SELECT hash, time, next_hash, next_time - time AS seconds FROM o WHERE next_hash IS NOT NULL
