WITH requests AS (${archived_requests})
SELECT ip, user_agent, min("timestamp") AS visit_start, max("timestamp") AS visit_end,
    count(*) AS requests, count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
    coalesce(sum(size), 0)::BIGINT AS bytes
FROM (${requests_in_visits})
GROUP BY ip, user_agent, visit
