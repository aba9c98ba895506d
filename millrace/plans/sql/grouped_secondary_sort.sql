SELECT rec_id, substr(rec_key, 1, 4) AS grp,
       row_number() OVER (PARTITION BY substr(rec_key, 1, 4) ORDER BY payload, rec_id) AS rank,
       count(*) OVER (PARTITION BY substr(rec_key, 1, 4)) AS group_size
FROM sort_records
