WITH logins AS (
    SELECT * FROM (${archived_requests})
    WHERE "timestamp" IS NOT NULL AND method = 'POST' AND path = '/login'
), failed AS (
    SELECT ip, "timestamp",
        ("timestamp" <= lag("timestamp") OVER in_time + INTERVAL 300 SECOND) IS NOT TRUE AS opens
    FROM logins WHERE status IN (401, 403)
    WINDOW in_time AS (PARTITION BY ip ORDER BY "timestamp")
), bursts AS (
    SELECT ip, min("timestamp") AS burst_start, max("timestamp") AS burst_end, count(*) AS failures
    FROM (
        SELECT *, sum(opens::INTEGER) OVER (PARTITION BY ip ORDER BY "timestamp") AS burst
        FROM failed
    )
    GROUP BY ip, burst HAVING failures >= 10
)
SELECT *, EXISTS (
    SELECT 1 FROM logins l
    WHERE l.ip = b.ip AND status BETWEEN 200 AND 399
        AND "timestamp" BETWEEN burst_start AND burst_end + INTERVAL 300 SECOND
) AS succeeded
FROM bursts b
