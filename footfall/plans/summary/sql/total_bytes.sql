SELECT coalesce(sum(size), 0)::BIGINT AS total_bytes, count(*) - count(size) AS unknown_sizes
FROM (${parse_logs})
