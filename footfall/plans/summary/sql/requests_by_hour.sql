SELECT hour("timestamp")::INTEGER AS hour, count(*) AS count FROM (${parse_logs}) GROUP BY ALL
