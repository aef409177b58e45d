WITH busy AS (
    SELECT date_trunc('hour', "timestamp") AS hour_start, count(*) AS requests
    FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL GROUP BY ALL
), hours AS (
    SELECT hour_start, coalesce(requests, 0) AS requests,
        (hour(hour_start), isodow(hour_start) >= 6) AS peers
    FROM (
        SELECT day + to_hours(unnest(range(24))) AS hour_start
        FROM (SELECT DISTINCT hour_start::DATE AS day FROM busy)
    ) LEFT JOIN busy USING (hour_start)
)
SELECT hour_start, requests, usual,
    median(abs(requests - usual)) OVER (PARTITION BY peers) AS spread,
    (requests - usual) / greatest(spread, 1) AS score, abs(score) > 6 AS anomaly
FROM (SELECT *, median(requests) OVER (PARTITION BY peers) AS usual FROM hours)
