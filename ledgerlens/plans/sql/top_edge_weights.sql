-- include: ledger
d AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src),
w AS (SELECT e.src, e.dst, e.value, d.out_degree, 1.0 / d.out_degree AS weight
      FROM edges e JOIN d USING (src))
SELECT CAST(row_number() OVER (ORDER BY out_degree, src, dst, value) AS INTEGER) AS rank,
       src, dst, value, weight
FROM w ORDER BY out_degree, src, dst, value LIMIT 10
