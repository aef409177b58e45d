WITH archive AS (${archived_requests})
SELECT path, count(*) AS not_found, min(received_at) AS first_received,
    path IN (SELECT path FROM archive WHERE status BETWEEN 200 AND 399) AS worked_before
FROM (${logged_requests})
WHERE status = 404 AND path NOT IN (SELECT path FROM archive WHERE status = 404)
GROUP BY path
