SELECT (status // 100) || 'xx' AS status_class, count(*) AS count FROM (${parse_logs}) GROUP BY ALL
