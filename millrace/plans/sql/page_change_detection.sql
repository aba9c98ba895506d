SELECT url_key, page_id, prev_page_id, http_status <> prev_status AS status_changed,
       html IS DISTINCT FROM prev_html AS body_changed
FROM (
    SELECT url_key, page_id, http_status, html,
           lag(page_id) OVER w AS prev_page_id, lag(http_status) OVER w AS prev_status, lag(html) OVER w AS prev_html
    FROM keyed WINDOW w AS (PARTITION BY url_key ORDER BY fetched_at, page_id)
) WHERE prev_page_id IS NOT NULL
