WITH gets AS (
    SELECT * FROM (${archived_requests})
    WHERE method = 'GET' AND "timestamp" IS NOT NULL AND path <> ''
), worked AS (
    SELECT path, count(*) AS successes, max("timestamp") AS last_success
    FROM gets WHERE status IN (200, 304) GROUP BY path
)
SELECT worked.*, min("timestamp") AS broken_since, count(*) AS not_found
FROM worked JOIN gets USING (path)
WHERE status = 404 AND "timestamp" > last_success
GROUP BY ALL
HAVING count(*) >= 3
