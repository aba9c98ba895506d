SELECT substr(rec_key, 1, 2) AS prefix, count(*) AS records, count(*) / (SELECT count(*) FROM sort_records) AS share
FROM sort_records GROUP BY 1
