SELECT *, (row_number() OVER (ORDER BY count DESC, status))::INTEGER AS rank
FROM (${status_counts})
QUALIFY rank <= 5
