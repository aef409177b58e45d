WITH requests AS (
    SELECT *, ${referrer_host} AS host FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL
), checkouts AS (
    SELECT DISTINCT ip, user_agent, "timestamp" AS checkout_at FROM requests
    WHERE path = '/checkout' AND status BETWEEN 200 AND 399
), credited AS (
    SELECT *, (
        SELECT host FROM requests r
        WHERE r.ip = c.ip AND r.user_agent = c.user_agent AND host NOT IN ('', 'www.shop.example')
            AND "timestamp" BETWEEN checkout_at - INTERVAL 7 DAY AND checkout_at
        ORDER BY "timestamp" DESC, host DESC LIMIT 1
    ) AS referrer_host
    FROM checkouts c
)
SELECT referrer_host, count(*) AS checkouts, count(DISTINCT (ip, user_agent)) AS visitors
FROM credited
GROUP BY referrer_host
