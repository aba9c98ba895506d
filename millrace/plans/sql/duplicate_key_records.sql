SELECT rec_key, count(*) AS n, list_sort(list(rec_id)) AS rec_ids FROM sort_records
WHERE rec_key IS NOT NULL GROUP BY 1 HAVING count(*) >= 2
