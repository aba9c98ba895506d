SELECT path AS url, count(*) AS n FROM requests GROUP BY 1
