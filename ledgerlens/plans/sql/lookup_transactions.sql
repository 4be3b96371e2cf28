-- include: blocks, ledger
m AS (
  SELECT hash, height, CAST(idx AS INTEGER) AS position, txid
  FROM (SELECT hash, height, unnest(tx) AS txid, unnest(generate_series(1, len(tx))) AS idx
        FROM block_archive)
)
SELECT m.hash, m.height, m.position, m.txid, a.txid IS NOT NULL AS found,
       coalesce(a.blockhash = m.hash, false) AS in_block
FROM m LEFT JOIN tx_archive a ON a.txid = m.txid
