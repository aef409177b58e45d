WITH seconds AS (
    SELECT path, "timestamp",
        CASE WHEN bool_or(status IN (200, 304)) THEN 'live'
            WHEN bool_or(status = 404) THEN 'missing' ELSE 'moved'
        END AS state
    FROM ((${archived_requests}) UNION ALL BY NAME (${logged_requests}))
    WHERE method = 'GET' AND "timestamp" IS NOT NULL AND path <> '' AND status IN (200, 304, 301, 404)
    GROUP BY path, "timestamp"
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY path ORDER BY "timestamp")
        - row_number() OVER (PARTITION BY path, state ORDER BY "timestamp") AS run
    FROM seconds
)
SELECT path, min("timestamp") AS valid_from,
    lead(min("timestamp")) OVER (PARTITION BY path ORDER BY min("timestamp")) AS valid_to,
    state, max("timestamp") AS last_seen
FROM runs
GROUP BY path, state, run
