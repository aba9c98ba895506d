SELECT date_trunc('hour', request_time) AS hour_start, count(*) AS requests,
       CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes_sent, count(DISTINCT client) AS clients
FROM requests GROUP BY 1
