-- include: blocks
o AS (
  SELECT lead(hash) OVER (ORDER BY time, hash) AS next_hash,
         lead(time) OVER (ORDER BY time, hash) - time AS seconds
  FROM block_archive
)
SELECT seconds - (((seconds % 60) + 60) % 60) AS bin_start, count(*) AS n_intervals
FROM o WHERE next_hash IS NOT NULL GROUP BY bin_start
