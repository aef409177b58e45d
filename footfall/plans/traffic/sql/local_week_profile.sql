WITH clocked AS (
    SELECT ip, timezone('Europe/Paris', timezone('UTC', "timestamp")) AS clock
    FROM (${logged_requests})
), week AS (
    SELECT (n // 24 + 1)::INTEGER AS weekday, (n % 24)::INTEGER AS hour FROM range(168) hours(n)
)
SELECT weekday, hour, count(ip) AS requests, count(DISTINCT ip) AS hosts
FROM week LEFT JOIN clocked ON isodow(clock) = weekday AND hour(clock) = hour
GROUP BY ALL
