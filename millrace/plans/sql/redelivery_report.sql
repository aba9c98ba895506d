SELECT server, count(*) AS rows, count(DISTINCT log_id) AS lines, count(*) - count(DISTINCT log_id) AS copies
FROM access_log GROUP BY server
