-- include: blocks
SELECT hash, height, CAST(idx AS INTEGER) AS position, txid, CAST(len(tx) AS INTEGER) AS n_tx
FROM (SELECT hash, height, tx, unnest(tx) AS txid, unnest(generate_series(1, len(tx))) AS idx
      FROM block_archive)
