SELECT
    CASE WHEN referrer IN ('-', '') THEN 'direct' WHEN referrer_host = '' THEN 'unknown'
        WHEN referrer_host = 'www.shop.example' THEN 'internal' ELSE 'external'
    END AS source,
    referrer_host, count(*) AS requests, count(DISTINCT ip) AS hosts,
    coalesce(sum(size), 0)::BIGINT AS bytes
FROM (SELECT *, ${referrer_host} AS referrer_host FROM (${logged_requests}))
GROUP BY ALL
