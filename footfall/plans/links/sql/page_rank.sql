WITH RECURSIVE edges AS MATERIALIZED (
    SELECT *, clicks / sum(clicks) OVER (PARTITION BY source) AS part FROM (${click_graph})
), pages AS MATERIALIZED (
    SELECT path, count(*) OVER () AS n, path NOT IN (SELECT source FROM edges) AS dead_end
    FROM (SELECT source AS path FROM edges UNION SELECT target FROM edges)
), scores AS (
    SELECT 0 AS iteration, path, n, dead_end, 1 / n AS score FROM pages
    UNION ALL
    SELECT iteration + 1, path, n, dead_end,
        0.15 / n + 0.85 * (coalesce(received, 0) + sum(if(dead_end, score, 0)) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target AS path, sum(score * part) AS received
        FROM scores JOIN edges ON source = path GROUP BY target
    ) USING (path)
    WHERE iteration < 20
)
SELECT path, (SELECT coalesce(sum(clicks), 0)::BIGINT FROM edges WHERE target = path) AS clicks_in,
    score
FROM scores
WHERE iteration = 20
