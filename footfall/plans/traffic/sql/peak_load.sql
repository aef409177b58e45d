WITH seconds AS (
    SELECT "timestamp", "timestamp"::DATE AS day, count(*) AS requests, sum(size) AS bytes,
        sum(count(*)) OVER (ORDER BY "timestamp" RANGE INTERVAL 59 SECOND PRECEDING) AS in_minute
    FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL GROUP BY "timestamp"
), peaks AS (
    SELECT day, max(requests) AS peak_second, max(in_minute)::BIGINT AS peak_minute,
        first("timestamp" ORDER BY in_minute DESC, "timestamp") AS peak_minute_end
    FROM seconds GROUP BY day
), slots AS (
    SELECT every.day, coalesce(sum(bytes), 0)::BIGINT AS bytes
    FROM (SELECT day, day + to_minutes(unnest(range(0, 1440, 5))) AS slot FROM peaks) every
    LEFT JOIN seconds ON time_bucket(INTERVAL 5 MINUTE, "timestamp") = slot
    GROUP BY every.day, slot
)
SELECT peaks.*, list(bytes ORDER BY bytes)[274] AS p95_slot_bytes, max(bytes) AS max_slot_bytes
FROM peaks JOIN slots USING (day)
GROUP BY ALL
