-- The pages of each visit in order, with reloads merged.
SELECT visit, path, row_number() OVER (PARTITION BY visit ORDER BY place) AS step
FROM (${ordered_page_views})
WHERE previous_path IS DISTINCT FROM path
