SELECT day, CAST(rank AS INTEGER) AS rank, url, n FROM (
    SELECT day, url, n, row_number() OVER (PARTITION BY day ORDER BY n DESC, url) AS rank FROM (
        SELECT CAST(request_time AS DATE) AS day, path AS url, count(*) AS n FROM requests GROUP BY 1, 2
    )
) WHERE rank <= 10
