SELECT CAST(request_time AS DATE) AS day, status, count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes_sent
FROM requests GROUP BY 1, 2
