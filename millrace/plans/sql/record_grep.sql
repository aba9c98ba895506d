SELECT rec_id, rec_key, payload FROM sort_records
WHERE coalesce(contains(rec_key, 'Zq'), false) OR contains(payload, 'Zq')
