WITH o AS (
    SELECT client, request_time, path, log_id,
        CASE WHEN lag(request_time) OVER w IS NULL OR request_time - lag(request_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
    FROM requests WINDOW w AS (PARTITION BY client ORDER BY request_time, log_id)
), n AS (
    SELECT *, sum(s) OVER (PARTITION BY client ORDER BY request_time, log_id) AS sid FROM o
)
SELECT client, min(request_time) AS session_start, max(request_time) AS session_end, count(*) AS requests,
       count(DISTINCT path) AS distinct_urls
FROM n GROUP BY client, sid
