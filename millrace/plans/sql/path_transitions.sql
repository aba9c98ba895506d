WITH o AS (
    SELECT client, request_time, path, log_id, lag(path) OVER w AS prev_path,
        CASE WHEN lag(request_time) OVER w IS NULL OR request_time - lag(request_time) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
    FROM requests WINDOW w AS (PARTITION BY client ORDER BY request_time, log_id)
)
SELECT prev_path AS from_url, path AS to_url, count(*) AS n FROM o WHERE s = 0 GROUP BY 1, 2
