-- Every request's raw line, numbered by request time within its server and UTC day.
WITH stored AS (SELECT DISTINCT log_id, line FROM access_log)
SELECT server, CAST(request_time AS DATE) AS day,
    row_number() OVER (PARTITION BY server, CAST(request_time AS DATE) ORDER BY request_time, log_id) AS line_no,
    log_id, line
FROM requests JOIN stored USING (log_id)
