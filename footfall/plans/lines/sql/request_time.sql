SELECT line_id, timestamp_str, "timestamp" FROM (${logged_requests})
