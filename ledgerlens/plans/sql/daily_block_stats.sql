-- include: blocks
SELECT CAST(to_timestamp(time) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS n_blocks,
       CAST(sum(ntx) AS BIGINT) AS n_transactions, min(height) AS first_height,
       max(height) AS last_height, min(time) AS first_time, max(time) AS last_time
FROM block_archive GROUP BY day
