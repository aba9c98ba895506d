-- Every purchase with the user's last click in the 24 hours before it.
WITH e AS (
    SELECT DISTINCT event_id, user_id, ts, event_type FROM events
    WHERE event_id IS NOT NULL AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT p.event_id, p.user_id, p.ts AS purchased_at,
       arg_max(c.event_id, (c.ts, c.event_id)) AS click_id, max(c.ts) AS clicked_at
FROM e p
LEFT JOIN e c ON c.user_id = p.user_id AND c.event_type = 'click' AND c.ts <= p.ts AND c.ts >= p.ts - INTERVAL 24 HOUR
WHERE p.event_type = 'purchase'
GROUP BY ALL
