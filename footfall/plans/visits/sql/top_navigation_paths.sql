WITH runs AS (
    SELECT visit, path AS first_path, lead(path) OVER in_order AS second_path,
        lead(path, 2) OVER in_order AS third_path
    FROM (${visit_steps})
    WINDOW in_order AS (PARTITION BY visit ORDER BY step)
), counts AS (
    SELECT first_path, second_path, third_path, count(DISTINCT visit) AS visits
    FROM runs WHERE third_path IS NOT NULL GROUP BY ALL
)
SELECT (row_number() OVER (ORDER BY visits DESC, first_path, second_path, third_path))::INTEGER
    AS rank, *
FROM counts
QUALIFY rank <= 100
