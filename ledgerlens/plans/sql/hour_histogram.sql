-- include: ledger
h AS (
  SELECT least(greatest(floor((time - 1540317600) / 3600.0), 0), 17) AS idx FROM receipts
),
s AS (SELECT 1540317600 + 3600 * CAST(idx AS BIGINT) AS hs FROM h)
SELECT strftime(to_timestamp(hs) AT TIME ZONE 'UTC', '%m/%d/%Y %H') || '00-'
       || strftime(to_timestamp(hs + 3600) AT TIME ZONE 'UTC', '%H') || '00' AS band,
       count(*) AS count
FROM s GROUP BY band
