SELECT * EXCLUDE (server, received_at, raw_log) FROM (${line_fields})
