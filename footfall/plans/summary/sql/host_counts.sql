SELECT ip, count(*) AS count FROM (${parse_logs}) GROUP BY ALL
