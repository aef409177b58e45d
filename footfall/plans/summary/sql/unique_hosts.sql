SELECT count(DISTINCT ip) AS unique_hosts FROM (${parse_logs})
