-- include: ledger
b AS (
  SELECT CASE
    WHEN value < 0.00001 THEN 'value < 0.00001'
    WHEN value < 0.000055 THEN '0.00001 <= value < 0.000055'
    WHEN value < 0.0001 THEN '0.000055 <= value < 0.0001'
    WHEN value < 0.00055 THEN '0.0001 <= value < 0.00055'
    WHEN value < 0.001 THEN '0.00055 <= value < 0.001'
    WHEN value < 0.0055 THEN '0.001 <= value < 0.0055'
    WHEN value < 0.01 THEN '0.0055 <= value < 0.01'
    WHEN value < 0.055 THEN '0.01 <= value < 0.055'
    WHEN value < 0.1 THEN '0.055 <= value < 0.1'
    WHEN value < 0.55 THEN '0.1 <= value < 0.55'
    WHEN value < 1 THEN '0.55 <= value < 1'
    WHEN value < 250 THEN '1 <= value < 250'
    WHEN value < 500 THEN '250 <= value < 500'
    WHEN value < 750 THEN '500 <= value < 750'
    WHEN value < 1000 THEN '750 <= value < 1000'
    WHEN value < 2500 THEN '1000 <= value < 2500'
    WHEN value < 5000 THEN '2500 <= value < 5000'
    WHEN value < 7500 THEN '5000 <= value < 7500'
    WHEN value < 10000 THEN '7500 <= value < 10000'
    WHEN value >= 10000 THEN 'value >= 10000'
  END AS band FROM receipts
)
SELECT band, count(*) AS count FROM b WHERE band IS NOT NULL GROUP BY band
