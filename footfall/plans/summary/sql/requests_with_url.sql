SELECT * FROM (${parse_logs}) WHERE url <> ''
