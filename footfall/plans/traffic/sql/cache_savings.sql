WITH delivered AS (
    SELECT * FROM (${archived_requests}) WHERE method = 'GET' AND status IN (200, 304)
), sent AS (
    SELECT url, "timestamp", max(size) AS full_size FROM delivered
    WHERE status = 200 AND size IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT lower(regexp_extract(path, '\.([A-Za-z0-9]+)\z', 1)) AS extension, count(*) AS requests,
    count(*) FILTER (status = 304) AS not_modified, coalesce(sum(size), 0)::BIGINT AS bytes,
    coalesce(sum(full_size) FILTER (status = 304), 0)::BIGINT AS saved_bytes
FROM delivered d ASOF LEFT JOIN sent s ON d.url = s.url AND d."timestamp" >= s."timestamp"
GROUP BY ALL
