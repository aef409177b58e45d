SELECT server, received_at::DATE AS day, count(*) AS lines,
    count(*) FILTER (delivery > 1) AS resent,
    count(*) FILTER (NOT valid) AS rejected,
    count(*) FILTER (valid AND "timestamp" IS NULL) AS bad_time,
    count(*) FILTER (valid AND size IS NULL) AS bad_size,
    count(*) FILTER (received_at > "timestamp" + INTERVAL 1 HOUR) AS late,
    count(*) FILTER ("timestamp" > received_at) AS early
FROM (
    SELECT *, row_number() OVER (PARTITION BY line_id ORDER BY received_at) AS delivery
    FROM (${typed_lines})
)
GROUP BY ALL
