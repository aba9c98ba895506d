-- Valid access-log lines, each log_id once, parsed into typed fields.
requests AS (
    SELECT DISTINCT log_id, server, received_at, c AS client,
        CASE WHEN u = '-' THEN NULL ELSE u END AS user_name,
        ts - (CASE WHEN sg = '-' THEN -1 ELSE 1 END) * (CAST(oh AS INTEGER) * 60 + CAST(om AS INTEGER)) * INTERVAL 1 MINUTE AS request_time,
        upper(m) AS method, p AS target, split_part(p, '?', 1) AS path,
        CAST(s AS INTEGER) AS status, CASE WHEN b = '-' THEN NULL ELSE CAST(b AS BIGINT) END AS bytes,
        CASE WHEN ref = '' OR ref = '"-"' THEN NULL ELSE ref[2:-2] END AS referer,
        CASE WHEN agent = '' OR agent = '"-"' THEN NULL ELSE agent[2:-2] END AS agent
    FROM (
        SELECT log_id, server, received_at, g.*,
            try_strptime(g.dd || '/' || g.mon || '/' || g.yyyy || ':' || g.hh || ':' || g.mi || ':' || g.ss, '%d/%b/%Y:%H:%M:%S') AS ts
        FROM (
            SELECT log_id, server, received_at,
                regexp_extract(t, '^(\S+) (\S+) (\S+) \[(\d{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] "([A-Za-z]+) (\S+) (\S+)" (\d{3}) (\d+|-)(?:[^"]*("[^"]*")(?:[^"]*("[^"]*"))?)?',
                    ['c','i','u','dd','mon','yyyy','hh','mi','ss','sg','oh','om','m','p','v','s','b','ref','agent']) AS g,
                regexp_matches(t, '^(\S+) (\S+) (\S+) \[(\d{2})/(Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/(\d{4}):(\d{2}):(\d{2}):(\d{2}) ([+-])(\d{2})(\d{2})\] "([A-Za-z]+) (\S+) (\S+)" (\d{3}) (\d+|-)') AS ok
            FROM (SELECT *, regexp_replace(line, '^[ \t]+|[ \t]+$', '', 'g') AS t FROM access_log WHERE line IS NOT NULL)
        ) WHERE ok
    ) WHERE ts IS NOT NULL
)
