SELECT line_id, size_str, size FROM (${logged_requests})
