SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY requests DESC, url))::INTEGER AS rank,
    url, requests
FROM (
    SELECT date_trunc('hour', "timestamp") AS hour_start, url, count(*) AS requests
    FROM (${logged_requests}) WHERE "timestamp" IS NOT NULL AND url <> '' GROUP BY ALL
)
QUALIFY rank <= 5
