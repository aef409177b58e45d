WITH requests AS MATERIALIZED (${logged_requests})
SELECT coalesce(family, 'Unknown') AS family, coalesce(is_bot, false) AS is_bot,
    count(*) AS requests, count(DISTINCT ip) AS hosts, count(DISTINCT user_agent) AS agents,
    coalesce(sum(size), 0)::BIGINT AS bytes
FROM requests LEFT JOIN (${winning_agent_rules}) USING (user_agent)
GROUP BY ALL
