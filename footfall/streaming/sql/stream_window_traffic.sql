SELECT time_bucket(INTERVAL 5 MINUTE, "timestamp") AS window_start, count(*) AS requests,
    count(*) FILTER (status BETWEEN 400 AND 599) AS errors, coalesce(sum(size), 0)::BIGINT AS bytes
FROM (${logged_requests})
WHERE "timestamp" BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 5 MINUTE
GROUP BY ALL
