-- include: blocks
SELECT hash, height, time, mediantime, difficulty, previousblockhash, nextblockhash, ntx, tx,
       batch, fetched_at
FROM block_archive
