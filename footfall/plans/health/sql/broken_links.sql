SELECT referrer_host, referrer_path, path, referrer_host = 'www.shop.example' AS internal,
    count(*) AS requests, count(DISTINCT ip) AS hosts, max("timestamp") AS last_seen
FROM (
    SELECT *, ${referrer_host} AS referrer_host, ${referrer_path} AS referrer_path
    FROM (${logged_requests})
)
WHERE status = 404 AND referrer_host <> ''
GROUP BY ALL
