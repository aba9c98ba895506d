SELECT CASE WHEN regexp_matches(referer, '^(?i:https?)://') THEN lower(regexp_extract(referer, '^(?i:https?)://([^/?#:]*)', 1)) END AS referer_host,
       count(*) AS requests
FROM requests GROUP BY 1
