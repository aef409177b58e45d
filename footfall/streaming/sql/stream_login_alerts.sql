WITH logins AS MATERIALIZED (
    SELECT * FROM (${logged_requests}) WHERE method = 'POST' AND path = '/login'
)
SELECT ip, success."timestamp" AS login_at, count(DISTINCT failure.line_id) AS failures
FROM logins success JOIN logins failure USING (ip)
WHERE success.status BETWEEN 200 AND 399 AND failure.status IN (401, 403)
    AND failure."timestamp"
        BETWEEN success."timestamp" - INTERVAL 600 SECOND AND success."timestamp"
GROUP BY ALL
HAVING failures >= 5
