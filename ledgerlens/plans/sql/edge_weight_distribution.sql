-- include: ledger
d AS (SELECT src, count(*) AS out_degree FROM edges GROUP BY src),
w AS (SELECT round(CAST(1 AS DECIMAL(38,20)) / d.out_degree, 5) AS weight
      FROM edges e JOIN d USING (src)),
c AS (SELECT weight, count(*) AS n_edges FROM w GROUP BY weight)
SELECT CAST(row_number() OVER (ORDER BY n_edges DESC, weight) AS INTEGER) AS rank,
       CAST(weight AS DOUBLE) AS weight, n_edges
FROM c ORDER BY n_edges DESC, weight LIMIT 10
