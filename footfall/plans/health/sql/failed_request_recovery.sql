WITH requests AS (
    SELECT * FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL
), failed AS (
    SELECT ip, method, url, "timestamp" AS failed_at, count(*) AS failures
    FROM requests WHERE status BETWEEN 500 AND 599 GROUP BY ALL
)
SELECT f.*, min(r."timestamp") AS recovered_at,
    date_diff('second', failed_at, recovered_at) AS wait_seconds
FROM failed f
LEFT JOIN (SELECT * FROM requests WHERE status BETWEEN 200 AND 399) r
    ON r.ip = f.ip AND r.method = f.method AND r.url = f.url
    AND r."timestamp" > failed_at AND r."timestamp" <= failed_at + INTERVAL 600 SECOND
GROUP BY f.ip, f.method, f.url, failed_at, failures
