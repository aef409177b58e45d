WITH delayed AS (
    SELECT server, floor(epoch(received_at) - epoch("timestamp"))::BIGINT AS delay
    FROM (${logged_requests}) WHERE "timestamp" IS NOT NULL
)
SELECT server, lines,
    delays[(50 * lines + 99) // 100] AS p50,
    delays[(95 * lines + 99) // 100] AS p95,
    delays[(99 * lines + 99) // 100] AS p99,
    p50 < 0 AS clock_ahead
FROM (
    SELECT server, count(*) AS lines, list(delay ORDER BY delay) AS delays
    FROM delayed GROUP BY server
)
