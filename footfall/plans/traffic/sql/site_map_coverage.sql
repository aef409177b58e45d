WITH requests AS (${archived_requests})
SELECT path, site_section, count(ip) FILTER (is_bot) AS bot_requests,
    count(ip) FILTER (is_bot IS NOT TRUE) AS other_requests,
    max("timestamp") FILTER (is_bot) AS last_crawled
FROM (SELECT path, min(site_section) AS site_section FROM site_pages GROUP BY path)
LEFT JOIN requests USING (path)
LEFT JOIN (${winning_agent_rules}) USING (user_agent)
GROUP BY ALL
