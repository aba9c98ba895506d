-- Files, unreadable files, bytes and latest change for every ancestor directory.
WITH parts AS (
    SELECT row_number() OVER () AS r, size_bytes, modified_at, string_split(path, '/') AS p FROM text_files
), dirs AS (
    SELECT r, '/' AS directory, size_bytes, modified_at FROM parts
    UNION
    SELECT r, array_to_string(p[1:i], '/'), size_bytes, modified_at
    FROM (SELECT *, unnest(range(1, len(p))) AS i FROM parts) WHERE array_to_string(p[1:i], '/') <> ''
)
SELECT directory, count(*) AS files, count(*) FILTER (WHERE size_bytes IS NULL) AS unreadable,
       CAST(sum(size_bytes) AS BIGINT) AS bytes, max(modified_at) AS latest_modified
FROM dirs GROUP BY directory
