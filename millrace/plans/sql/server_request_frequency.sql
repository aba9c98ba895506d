SELECT s.server, coalesce(r.requests, 0) AS requests, s.lines - coalesce(r.requests, 0) AS invalid_lines,
       coalesce(r.bytes_sent, 0) AS bytes_sent
FROM (SELECT server, count(DISTINCT log_id) AS lines FROM access_log GROUP BY server) s
LEFT JOIN (SELECT server, count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes_sent FROM requests GROUP BY server) r
USING (server)
