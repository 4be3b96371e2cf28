-- include: ledger
spend AS (
  SELECT i.prev_txid AS txid, i.prev_index AS output_index, min(t.time) AS time
  FROM ledger_in i JOIN ledger_tx t USING (txid)
  GROUP BY ALL
),
event AS (
  SELECT address, time, value AS received, 0 AS spent FROM receipts WHERE address <> 'n/a'
  UNION ALL
  SELECT r.address, s.time, 0, r.value FROM receipts r JOIN spend s USING (txid, output_index) WHERE r.address <> 'n/a'
),
per_day AS (
  SELECT address, CAST(make_timestamp(time * 1000000) AS DATE) AS day,
         CAST(coalesce(sum(received), 0) AS DECIMAL(30,8)) AS received, CAST(coalesce(sum(spent), 0) AS DECIMAL(30,8)) AS spent
  FROM event GROUP BY 1, 2
)
SELECT address, day, received, spent,
       sum(received - spent) OVER (PARTITION BY address ORDER BY day NULLS FIRST) AS balance
FROM per_day
