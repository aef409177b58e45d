SELECT line_id, received_at, "timestamp"::DATE AS day,
    ip, timestamp_str, method, url, protocol, referrer, user_agent, status, size, "timestamp"
FROM (${first_valid_deliveries})
