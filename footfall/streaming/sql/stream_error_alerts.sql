SELECT server, window_start, count(*) AS requests,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    server_errors / requests AS error_rate
FROM (
    SELECT server, status,
        time_bucket(INTERVAL 5 MINUTE, "timestamp") - to_minutes(unnest([0, 5, 10])) AS window_start
    FROM (${logged_requests}) WHERE "timestamp" IS NOT NULL
)
GROUP BY server, window_start
HAVING server_errors >= 3 AND error_rate >= 0.25
