SELECT row_number() OVER (ORDER BY "timestamp" NULLS LAST, line_id) AS position, line_id, raw_log
FROM (${first_valid_deliveries})
