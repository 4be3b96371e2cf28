-- include: ledger
spend AS (
  SELECT i.prev_txid AS txid, i.prev_index AS output_index, min(t.time) AS time
  FROM ledger_in i JOIN ledger_tx t USING (txid)
  GROUP BY ALL
),
aged AS (
  SELECT s.time AS spent_time, s.time - r.time AS age, coalesce(r.value, 0) AS value
  FROM receipts r JOIN spend s USING (txid, output_index)
  WHERE r.address <> 'n/a' AND s.time - r.time IS NOT NULL
)
SELECT CAST(make_timestamp(spent_time * 1000000) AS DATE) AS day, count(*) AS n_coins, sum(value) AS value,
       CAST(sum(CAST(value AS DECIMAL(25,8)) * CAST(age AS DECIMAL(11,0))) AS DOUBLE) / 86400 AS coin_days,
       quantile_disc(age, 0.5) AS median_age
FROM aged GROUP BY 1
