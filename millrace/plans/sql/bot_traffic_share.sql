SELECT CAST(request_time AS DATE) AS day, count(*) AS requests,
       count(*) FILTER (WHERE regexp_matches(agent, '(?i)bot|crawler|spider')) AS bot_requests,
       (count(*) FILTER (WHERE regexp_matches(agent, '(?i)bot|crawler|spider'))) / count(*) AS bot_share
FROM requests GROUP BY 1
