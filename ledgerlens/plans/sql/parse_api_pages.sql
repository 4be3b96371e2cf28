-- include: pages
SELECT page_id, method, status, result, error_message FROM parsed_pages
