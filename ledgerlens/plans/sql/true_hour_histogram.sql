-- include: ledger
s AS (SELECT 1540317600 + 3600 * CAST(floor((time - 1540317600) / 3600.0) AS BIGINT) AS hour_start
      FROM receipts)
SELECT hour_start,
       strftime(to_timestamp(hour_start) AT TIME ZONE 'UTC', '%m/%d/%Y %H') || '00-'
       || strftime(to_timestamp(hour_start + 3600) AT TIME ZONE 'UTC', '%H') || '00' AS band,
       count(*) AS count
FROM s GROUP BY hour_start
