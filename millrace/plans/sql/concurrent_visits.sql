WITH open_hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', session_start), session_end, INTERVAL 1 HOUR)) AS hour FROM visits
), at_once AS (
    SELECT a.hour, instant, count(*) AS n
    FROM (SELECT DISTINCT hour, greatest(session_start, hour) AS instant FROM open_hours) AS a
    JOIN open_hours AS b ON a.hour = b.hour AND instant BETWEEN b.session_start AND b.session_end
    GROUP BY a.hour, instant
)
SELECT hour, (SELECT count(*) FROM open_hours AS o WHERE o.hour = at_once.hour) AS visits, max(n) AS peak, arg_max(instant, (n, -epoch_us(instant))) AS peak_at
FROM at_once GROUP BY hour
