SELECT CAST(row_number() OVER (ORDER BY requests DESC, client) AS INTEGER) AS rank, client, requests, bytes_sent FROM (
    SELECT client, count(*) AS requests, CAST(sum(coalesce(bytes, 0)) AS BIGINT) AS bytes_sent FROM requests GROUP BY 1
) QUALIFY rank <= 20
