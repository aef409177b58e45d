WITH levels AS (
    SELECT ip, path, size, unnest(range(1, len(string_split(path, '/')))) AS depth
    FROM (${archived_requests}) WHERE starts_with(path, '/')
)
SELECT array_to_string(string_split(path, '/')[1:depth], '/') || '/' AS directory,
    depth::INTEGER AS depth, count(*) AS requests, count(DISTINCT path) AS paths,
    count(DISTINCT ip) AS hosts, coalesce(sum(size), 0)::BIGINT AS bytes
FROM levels
GROUP BY ALL
