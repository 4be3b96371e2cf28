-- include: blocks
SELECT hash, time, height, CAST(length(regexp_extract(hash, '^0*', 0)) AS INTEGER) AS zeros
FROM block_archive ORDER BY time, hash
