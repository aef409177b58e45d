WITH RECURSIVE followed AS (
    SELECT status, "timestamp", split_part(url, '?', 1) AS path,
        lead(split_part(url, '?', 1)) OVER in_order AS next_path,
        lead("timestamp") OVER in_order AS next_time
    FROM (${first_valid_deliveries}) WHERE "timestamp" IS NOT NULL
    WINDOW in_order AS (PARTITION BY ip, user_agent ORDER BY "timestamp", line_id)
), redirects AS MATERIALIZED (
    SELECT path, next_path FROM followed
    WHERE status = 301 AND next_path <> path AND next_time <= "timestamp" + INTERVAL 2 SECOND
    GROUP BY path, next_path
    QUALIFY row_number() OVER (PARTITION BY path ORDER BY count(*) DESC, next_path) = 1
), walks AS (
    SELECT path, next_path AS final_path, [path] AS passed FROM redirects
    UNION ALL
    SELECT walks.path, next_path, list_append(passed, final_path)
    FROM walks JOIN redirects ON redirects.path = final_path
    WHERE NOT list_contains(passed, final_path)
)
SELECT path, next_path, final_path, len(passed)::INTEGER AS hops, final_path IS NULL AS loops
FROM redirects
LEFT JOIN (SELECT * FROM walks WHERE final_path NOT IN (SELECT path FROM redirects)) USING (path)
