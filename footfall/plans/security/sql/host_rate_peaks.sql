SELECT ip, count(*) AS requests, max(rate) AS peak_rate,
    first("timestamp" ORDER BY rate DESC, "timestamp") AS peak_at,
    count(*) FILTER (rate > 30) AS over_limit
FROM (
    SELECT ip, "timestamp",
        count(*) OVER (PARTITION BY ip ORDER BY "timestamp" RANGE INTERVAL 59 SECOND PRECEDING)
            AS rate
    FROM (${logged_requests}) WHERE "timestamp" IS NOT NULL
)
GROUP BY ip
