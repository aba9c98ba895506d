-- Every fetch with its URL key and host.
keyed AS (
    SELECT *, lower(regexp_replace(u.a, ':[0-9]*$', '')) AS host,
           lower(regexp_replace(u.a, ':[0-9]*$', '')) || CASE WHEN u.r LIKE '/%' THEN u.r ELSE '/' || u.r END AS url_key
    FROM (SELECT *, regexp_extract(url, '^(?i:https?)://([^/?#]*)([^#]*)', ['a', 'r']) AS u FROM web_pages)
)
