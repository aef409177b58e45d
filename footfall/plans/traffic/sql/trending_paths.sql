WITH counts AS (
    SELECT date_trunc('week', "timestamp")::DATE AS week, path, count(*) AS n
    FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL AND path <> '' GROUP BY ALL
), moves AS (
    SELECT week, path, coalesce(now.n, 0) AS requests, coalesce(earlier.n, 0) AS previous_requests,
        requests - previous_requests AS growth, if(growth > 0, 'up', 'down') AS direction
    FROM counts now
    FULL JOIN (SELECT week + 7 AS week, path, n FROM counts) earlier USING (week, path)
)
SELECT week, direction,
    (row_number() OVER (PARTITION BY week, direction ORDER BY abs(growth) DESC, path))::INTEGER
        AS rank,
    path, requests, previous_requests, growth
FROM moves
WHERE growth <> 0 AND week IN (SELECT week FROM counts) AND week - 7 IN (SELECT week FROM counts)
QUALIFY rank <= 20
