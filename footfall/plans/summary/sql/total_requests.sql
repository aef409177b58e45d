SELECT count(*) AS total_requests FROM (${parse_logs})
