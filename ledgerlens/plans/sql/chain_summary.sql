-- include: blocks
SELECT (SELECT height FROM block_archive ORDER BY height DESC, hash DESC LIMIT 1) AS height,
       (SELECT hash FROM block_archive ORDER BY height DESC, hash DESC LIMIT 1) AS hash,
       (SELECT difficulty FROM block_archive ORDER BY height DESC, hash DESC LIMIT 1) AS difficulty,
       (SELECT count(*) FROM block_archive) AS n_blocks
