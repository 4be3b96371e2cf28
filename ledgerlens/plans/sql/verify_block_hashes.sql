-- include: blocks, pages
p AS (
  SELECT page_id, TRY_CAST(regexp_extract(url, '/([^/?#]+)/?(?:[?#].*)?$', 1) AS BIGINT) AS height,
         result AS api_hash
  FROM parsed_pages WHERE method = 'getblockhash' AND status = 'ok'
)
SELECT p.page_id, p.height, p.api_hash, a.hash AS archive_hash, coalesce(p.api_hash = a.hash, false) AS matches
FROM p LEFT JOIN block_archive a ON a.height = p.height
