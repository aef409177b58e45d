WITH steps AS MATERIALIZED (${visit_steps}), pairs AS (
    SELECT one.path, two.path AS other_path, count(DISTINCT visit) AS together
    FROM steps one JOIN steps two USING (visit)
    WHERE abs(one.step - two.step) <= 5 AND one.path <> two.path
    GROUP BY ALL HAVING together >= 2
)
SELECT path,
    (row_number() OVER (PARTITION BY path ORDER BY together DESC, other_path))::INTEGER AS rank,
    other_path, together, together / visits AS share
FROM pairs
JOIN (SELECT path, count(DISTINCT visit) AS visits FROM steps GROUP BY path) USING (path)
QUALIFY rank <= 5
