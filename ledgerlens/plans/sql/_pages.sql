page_text AS (
  SELECT page_id, url, regexp_extract(url, '/api/([^/?#]+)', 1) AS method,
         CASE WHEN regexp_matches(html, '(?s)<pre(\s[^>]*)?>(.*?)</pre>')
              THEN replace(replace(replace(replace(
                     regexp_extract(html, '(?s)<pre(?:\s[^>]*)?>(.*?)</pre>', 1),
                     '&quot;', '"'), '&lt;', '<'), '&gt;', '>'), '&amp;', '&')
         END AS payload
  FROM api_pages
),
page_status AS (
  SELECT page_id, url, method, payload,
         CASE WHEN payload IS NULL OR NOT json_valid(payload) OR json_type(payload) <> 'OBJECT'
                THEN 'unparsed'
              WHEN json_type(payload, '$.error') = 'OBJECT' THEN 'error'
              ELSE 'ok' END AS status
  FROM page_text
),
parsed_pages AS (
  SELECT page_id, url, method, payload, status,
         CASE WHEN status = 'ok' THEN
           CASE WHEN json_type(payload, '$.result') = 'VARCHAR'
                THEN json_extract_string(payload, '$.result')
                WHEN json_type(payload, '$.result') = 'NULL' THEN NULL
                ELSE CAST(json_extract(payload, '$.result') AS VARCHAR) END
         END AS result,
         CASE WHEN status = 'error' THEN json_extract_string(payload, '$.error.message') END
           AS error_message
  FROM page_status
)
