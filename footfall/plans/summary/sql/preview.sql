SELECT * FROM (${parse_logs})
ORDER BY "timestamp" NULLS LAST, ip, timestamp_str, method, url, protocol, referrer, user_agent,
    status, size NULLS FIRST
LIMIT 5
