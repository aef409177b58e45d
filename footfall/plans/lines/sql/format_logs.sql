SELECT format(
    '{} - - [{}] "{} {} {}" {:03d} {} "{}" "{}"',
    ip, timestamp_str, method, url, protocol, status,
    CASE WHEN status = 304 OR size IS NULL THEN '-' ELSE size::VARCHAR END,
    referrer, user_agent
) AS raw_log
FROM request_archive
