SELECT ip, bytes, row_number() OVER ranking AS rank,
    (sum(bytes) OVER ranking)::BIGINT AS running_bytes,
    running_bytes / nullif(sum(bytes) OVER (), 0) AS running_share
FROM (SELECT ip, coalesce(sum(size), 0)::BIGINT AS bytes FROM (${logged_requests}) GROUP BY ip)
WINDOW ranking AS (ORDER BY bytes DESC, ip)
