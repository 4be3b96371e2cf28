-- include: ledger
SELECT src, dst, count(*) AS n_edges, sum(value) AS value FROM edges GROUP BY src, dst
