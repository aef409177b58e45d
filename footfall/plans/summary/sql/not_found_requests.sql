SELECT * FROM (${parse_logs}) WHERE status = 404
