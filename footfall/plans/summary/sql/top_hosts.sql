SELECT *, (row_number() OVER (ORDER BY count DESC, ip))::INTEGER AS rank
FROM (${host_counts})
QUALIFY rank <= 10
