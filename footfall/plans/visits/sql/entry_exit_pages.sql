SELECT path, count(*) AS views, count(*) FILTER (place = 1) AS entries,
    count(*) FILTER (next_time IS NULL) AS exits,
    count(*) FILTER (place = 1 AND next_time IS NULL) AS bounces,
    avg(date_diff('second', "timestamp", next_time)) AS mean_seconds
FROM (${ordered_page_views})
GROUP BY path
