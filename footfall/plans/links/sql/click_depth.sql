WITH RECURSIVE edges AS MATERIALIZED (${click_graph}), reached(path, depth, via_path)
USING KEY (path) AS (
    SELECT DISTINCT path, 0, NULL::VARCHAR FROM site_pages WHERE path = '/'
    UNION ALL
    SELECT target, min(depth) + 1, min(source)
    FROM reached JOIN edges ON source = path
    WHERE target NOT IN (SELECT path FROM recurring.reached)
    GROUP BY target
)
SELECT path, depth, via_path
FROM (SELECT DISTINCT path FROM site_pages) LEFT JOIN reached USING (path)
