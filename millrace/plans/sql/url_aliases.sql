SELECT url_key, count(DISTINCT url) AS n_spellings, list_sort(list(DISTINCT url)) AS spellings
FROM keyed GROUP BY 1 HAVING count(DISTINCT url) >= 2
