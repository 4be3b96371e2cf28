-- include: blocks
SELECT hash, height, time, ntx FROM block_archive
WHERE height BETWEEN 546000 AND 546099 ORDER BY height DESC, hash
