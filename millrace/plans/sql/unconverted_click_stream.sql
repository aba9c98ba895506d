WITH e AS (
    SELECT DISTINCT event_id, user_id, ts, event_type FROM events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT event_id, user_id, ts AS clicked_at FROM e AS c
WHERE event_type = 'click' AND ts + INTERVAL 24 HOUR < (SELECT max(ts) FROM e) AND NOT EXISTS (
    SELECT 1 FROM e AS p WHERE p.event_type = 'purchase' AND p.user_id = c.user_id AND p.ts BETWEEN c.ts AND c.ts + INTERVAL 24 HOUR
)
