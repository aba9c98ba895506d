SELECT server, count(*) AS lines, count(*) FILTER (WHERE d >= 600) AS late_lines, max(d) AS max_delay_seconds,
       (count(*) FILTER (WHERE d >= 600)) / count(*) AS late_fraction
FROM (SELECT server, CAST(floor(epoch_us(received_at - request_time) / 1000000.0) AS BIGINT) AS d FROM requests)
GROUP BY 1
