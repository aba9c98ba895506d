-- Each client's requests split where more than 30 minutes pass without one.
visits AS (
    SELECT client, min(request_time) AS session_start, max(request_time) AS session_end FROM (
        SELECT *, sum(s) OVER (PARTITION BY client ORDER BY request_time, log_id) AS visit FROM (
            SELECT client, request_time, log_id,
                CASE WHEN request_time - lag(request_time) OVER (PARTITION BY client ORDER BY request_time, log_id) <= INTERVAL 30 MINUTE THEN 0 ELSE 1 END AS s
            FROM requests
        )
    ) GROUP BY client, visit
)
