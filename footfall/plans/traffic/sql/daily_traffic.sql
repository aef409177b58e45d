WITH dated AS (
    SELECT *, "timestamp"::DATE AS day FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL
), days AS (
    SELECT day, count(*) AS requests, count(DISTINCT ip) AS hosts,
        count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
        coalesce(sum(size), 0)::BIGINT AS bytes
    FROM dated GROUP BY day
)
SELECT d.*,
    (SELECT count(DISTINCT ip) FROM dated r WHERE r.day BETWEEN d.day - 6 AND d.day) AS hosts_7d,
    d.requests - earlier.requests AS weekly_change
FROM days d LEFT JOIN days earlier ON earlier.day = d.day - 7
