-- include: ledger
r AS (
  SELECT address, count(*) AS n, sum(value) AS received, min(time) AS t0, max(time) AS t1
  FROM receipts WHERE address <> 'n/a' GROUP BY address
),
s AS (
  SELECT sender AS address, count(*) AS n, min(time) AS t0, max(time) AS t1
  FROM resolved WHERE src_status = 'resolved' GROUP BY sender
)
SELECT coalesce(r.address, s.address) AS address, coalesce(r.n, 0) AS n_receipts,
       coalesce(r.received, 0) AS received, coalesce(s.n, 0) AS n_spends,
       least(r.t0, s.t0) AS first_time, greatest(r.t1, s.t1) AS last_time
FROM r FULL OUTER JOIN s ON r.address = s.address
