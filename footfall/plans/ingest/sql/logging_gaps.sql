SELECT server, "timestamp" AS gap_start,
    lead("timestamp") OVER (PARTITION BY server ORDER BY "timestamp") AS gap_end,
    date_diff('second', gap_start, gap_end) AS gap_seconds
FROM (${logged_requests})
WHERE server IS NOT NULL
    AND "timestamp" BETWEEN received_at - INTERVAL 7 DAY AND received_at + INTERVAL 7 DAY
QUALIFY gap_seconds > 1800
