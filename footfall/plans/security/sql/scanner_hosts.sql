SELECT ip, "timestamp"::DATE AS day, count(*) AS requests,
    count(*) FILTER (status = 404) AS not_found,
    count(DISTINCT path) FILTER (status = 404) AS missing_paths,
    min("timestamp") FILTER (status = 404) AS first_probe,
    max("timestamp") FILTER (status = 404) AS last_probe
FROM (${logged_requests})
WHERE "timestamp" IS NOT NULL
GROUP BY ip, day
HAVING missing_paths >= 10 AND 2 * not_found >= requests
