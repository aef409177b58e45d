SELECT * EXCLUDE (path) REPLACE (
    CASE WHEN "timestamp" >= TIMESTAMP '2026-03-09' THEN ip
        WHEN regexp_full_match(ip, '(\d{1,3}\.){3}\d{1,3}') THEN regexp_replace(ip, '\d+\z', '0')
        ELSE '-'
    END AS ip
)
FROM (${archived_requests})
WHERE "timestamp" IS NULL OR "timestamp" >= TIMESTAMP '2026-02-23'
