-- The archive's page views with their place in the visit and their neighbours.
WITH requests AS (${archived_requests})
SELECT visit, "timestamp", path, row_number() OVER in_order AS place,
    lag(path) OVER in_order AS previous_path, lead("timestamp") OVER in_order AS next_time
FROM (${requests_in_visits})
WHERE method = 'GET' AND status IN (200, 304) AND path IN (SELECT path FROM site_pages)
WINDOW in_order AS (PARTITION BY visit ORDER BY "timestamp", path)
