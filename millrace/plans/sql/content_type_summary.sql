SELECT nullif(lower(trim(split_part(content_type, ';', 1))), '') AS content_type, http_status, count(*) AS fetches
FROM web_pages GROUP BY 1, 2
