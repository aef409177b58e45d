SELECT ip, count(*) AS count, coalesce(sum(size), 0)::BIGINT AS bytes,
    max("timestamp") AS last_seen
FROM (${logged_requests})
GROUP BY ip
