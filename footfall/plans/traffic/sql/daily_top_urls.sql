WITH ranked AS (
    SELECT "timestamp"::DATE AS day, url, count(*) AS requests,
        row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, url) AS rank
    FROM (${archived_requests}) WHERE "timestamp" IS NOT NULL AND url <> '' GROUP BY day, url
)
SELECT today.day, today.rank::INTEGER AS rank, today.url, today.requests,
    earlier.rank AS previous_rank
FROM ranked today
LEFT JOIN ranked earlier ON earlier.day = today.day - 1 AND earlier.url = today.url
WHERE today.rank <= 10
