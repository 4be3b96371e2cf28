-- include: ledger, blocks
paid AS (
  SELECT txid, arg_min(address, output_index) AS miner, sum(coalesce(value, 0)) AS income
  FROM receipts WHERE address <> 'n/a' GROUP BY txid
)
SELECT coalesce(p.miner, 'n/a') AS miner, count(*) AS n_blocks,
       count(*) / (SELECT count(*) FROM block_archive) AS share, coalesce(sum(p.income), 0) AS income
FROM block_archive b LEFT JOIN paid p ON p.txid = b.tx[1]
GROUP BY 1
