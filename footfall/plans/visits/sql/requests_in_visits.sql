-- The timed rows of the enclosing statement's `requests`, each with its `visit`.
SELECT *, (ip, user_agent, max(opened) OVER in_time) AS visit
FROM (
    SELECT *, if(
        "timestamp" <= lag("timestamp") OVER (PARTITION BY ip, user_agent ORDER BY "timestamp")
            + INTERVAL 1800 SECOND,
        NULL, "timestamp"
    ) AS opened
    FROM requests WHERE "timestamp" IS NOT NULL
)
WINDOW in_time AS (PARTITION BY ip, user_agent ORDER BY "timestamp")
