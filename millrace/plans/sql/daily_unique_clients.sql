WITH r AS (SELECT client, CAST(request_time AS DATE) AS day FROM requests),
f AS (SELECT client, min(day) AS day FROM r GROUP BY 1)
SELECT day, count(DISTINCT client) AS clients, count(*) AS requests,
       coalesce(any_value(nc), 0) AS new_clients
FROM r LEFT JOIN (SELECT day, count(*) AS nc FROM f GROUP BY 1) USING (day) GROUP BY day
