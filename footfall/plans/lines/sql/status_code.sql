SELECT line_id, status_str, status FROM (${logged_requests})
