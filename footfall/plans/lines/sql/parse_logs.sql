SELECT ip, timestamp_str, method, url, protocol, referrer, user_agent, status, size, "timestamp"
FROM (${logged_requests})
