-- include: ledger, blocks
listed AS (
  SELECT height, unnest(tx) AS txid FROM block_archive
)
SELECT r.address, min(l.height) AS first_height, max(l.height) AS last_height
FROM receipts r LEFT JOIN listed l USING (txid)
WHERE r.address <> 'n/a'
GROUP BY r.address
