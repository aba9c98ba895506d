SELECT coalesce(regexp_extract(referer, '^https://search\.example/[^?#]*\?(?:[^#&]*&)*?q(?:=([^&#]*))?(?:[&#]|$)', 1), '') AS term,
       count(*) AS requests, count(DISTINCT client) AS clients
FROM requests WHERE regexp_matches(referer, '^https://search\.example/[^?#]*\?(?:[^#&]*&)*?q(?:=([^&#]*))?(?:[&#]|$)')
GROUP BY 1
