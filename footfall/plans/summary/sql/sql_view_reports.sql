SELECT 'top_statuses' AS report, status::VARCHAR AS key, count, rank FROM (${top_statuses})
UNION ALL
SELECT 'top_urls', url, count, rank FROM (${top_urls})
