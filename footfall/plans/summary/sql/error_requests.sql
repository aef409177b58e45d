SELECT *, status = 404 AS not_found FROM (${parse_logs}) WHERE status BETWEEN 400 AND 599
