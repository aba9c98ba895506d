SELECT url_key, page_id, url, fetched_at, http_status, fetch_count FROM (
    SELECT *, row_number() OVER (PARTITION BY url_key ORDER BY fetched_at DESC, page_id DESC) AS rn,
           count(*) OVER (PARTITION BY url_key) AS fetch_count
    FROM keyed
) WHERE rn = 1
