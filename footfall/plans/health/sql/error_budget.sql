WITH days AS (
    SELECT "timestamp"::DATE AS day, count(*) AS requests,
        count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors
    FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL GROUP BY day
)
SELECT *, 1 - server_errors / requests AS availability,
    sum(server_errors) OVER recent / sum(requests) OVER recent / 0.01 AS budget_used
FROM days
WINDOW recent AS (ORDER BY day RANGE INTERVAL 27 DAY PRECEDING)
