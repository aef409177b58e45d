WITH requests AS (${logged_requests})
SELECT ip, user_agent, min("timestamp") AS visit_start, max("timestamp") AS visit_end,
    count(*) AS requests, coalesce(sum(size), 0)::BIGINT AS bytes
FROM (${requests_in_visits})
GROUP BY ip, user_agent, visit
