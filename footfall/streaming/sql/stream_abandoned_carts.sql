WITH posts AS (
    SELECT * FROM (${logged_requests})
    WHERE method = 'POST' AND status BETWEEN 200 AND 399 AND path IN ('/cart', '/checkout')
)
SELECT DISTINCT ip, user_agent, "timestamp" AS added_at
FROM posts added
WHERE path = '/cart'
    AND "timestamp" + INTERVAL 1 HOUR <= (SELECT max(received_at) FROM (${delivered_lines}))
    AND NOT EXISTS (
        FROM posts later
        WHERE later.ip = added.ip AND later.user_agent = added.user_agent
            AND epoch(later."timestamp") - epoch(added."timestamp")
                BETWEEN if(later.path = '/cart', 1, 0) AND 3600
    )
