SELECT ip, count(*) AS requests, coalesce(sum(size), 0)::BIGINT AS bytes,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen,
    last(user_agent ORDER BY "timestamp", user_agent) FILTER ("timestamp" IS NOT NULL)
        AS last_user_agent,
    CASE WHEN bool_and(is_new) THEN 'new' WHEN bool_or(is_new) THEN 'returning' ELSE 'absent' END
        AS host_state
FROM (${all_requests})
GROUP BY ip
