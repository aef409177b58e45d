WITH slotted AS (
    SELECT ip, time_bucket(INTERVAL 15 MINUTE, "timestamp") AS slot,
        status BETWEEN 500 AND 599 AS failed
    FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL
), bad AS (
    SELECT slot, slot - to_minutes(15 * row_number() OVER (ORDER BY slot)) AS episode
    FROM slotted GROUP BY slot
    HAVING count(*) FILTER (failed) >= 3 AND 2 * count(*) FILTER (failed) >= count(*)
)
SELECT min(slot) AS episode_start, max(slot) + INTERVAL 15 MINUTE AS episode_end,
    count(*) AS requests, count(*) FILTER (failed) AS server_errors,
    count(DISTINCT ip) FILTER (failed) AS hosts_hit
FROM bad JOIN slotted USING (slot)
GROUP BY episode
