SELECT grouping(day, method, status_class)::INTEGER AS level, day, method, status_class,
    count(*) AS requests, count(DISTINCT ip) AS hosts, coalesce(sum(size), 0)::BIGINT AS bytes
FROM (
    SELECT *, "timestamp"::DATE AS day, (status // 100) || 'xx' AS status_class
    FROM (${archived_requests})
)
GROUP BY CUBE (day, method, status_class)
HAVING count(*) > 0
