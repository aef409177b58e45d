SELECT *, (row_number() OVER (ORDER BY count DESC, url))::INTEGER AS rank
FROM (${not_found_counts})
QUALIFY rank <= 10
