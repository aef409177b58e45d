SELECT previous_path AS from_path, path AS to_path, count(*) AS moves,
    count(*) / sum(count(*)) OVER (PARTITION BY previous_path) AS share
FROM (${ordered_page_views})
WHERE previous_path <> path
GROUP BY previous_path, path
