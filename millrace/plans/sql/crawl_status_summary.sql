SELECT host, http_status, count(*) AS fetches, count(DISTINCT url_key) AS url_keys FROM keyed GROUP BY 1, 2
