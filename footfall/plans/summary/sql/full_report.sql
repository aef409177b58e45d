WITH requests AS MATERIALIZED (${parse_logs})
SELECT 'total_requests' AS report, '' AS key, count(*) AS value FROM requests
UNION ALL
SELECT 'unique_hosts', '', count(DISTINCT ip) FROM requests
UNION ALL
SELECT 'error_count', '', count(*) FROM requests WHERE status BETWEEN 400 AND 599
UNION ALL
SELECT 'status_counts', status::VARCHAR, count(*) FROM requests GROUP BY status
UNION ALL (
    SELECT 'top_statuses', status::VARCHAR, count(*) FROM requests
    GROUP BY status ORDER BY count(*) DESC, status LIMIT 5
)
UNION ALL (
    SELECT 'top_urls', url, count(*) FROM requests WHERE url <> ''
    GROUP BY url ORDER BY count(*) DESC, url LIMIT 10
)
UNION ALL (
    SELECT 'top_not_found', url, count(*) FROM requests WHERE status = 404
    GROUP BY url ORDER BY count(*) DESC, url LIMIT 10
)
