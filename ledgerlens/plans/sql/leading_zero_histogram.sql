-- include: blocks
SELECT CAST(length(regexp_extract(hash, '^0*', 0)) AS INTEGER) AS zeros, count(*) AS n_blocks
FROM block_archive GROUP BY zeros
