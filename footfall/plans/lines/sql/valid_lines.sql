SELECT line_id, server, received_at, raw_log FROM (${logged_requests})
