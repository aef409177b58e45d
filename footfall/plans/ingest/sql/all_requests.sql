-- The archive and the current log together.
SELECT ip, url, user_agent, status, size, "timestamp", false AS is_new FROM (${archived_requests})
UNION ALL
SELECT ip, url, user_agent, status, size, "timestamp", true FROM (${logged_requests})
