-- include: ledger
d AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src)
SELECT e.src, e.dst, e.value, 1.0 / d.out_degree AS weight FROM edges e JOIN d USING (src)
