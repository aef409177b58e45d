SELECT "timestamp"::DATE AS day, url, count(*) AS requests,
    count(*) FILTER (status BETWEEN 400 AND 599) AS errors,
    coalesce(sum(size), 0)::BIGINT AS bytes,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'kept' END
        AS merge_action
FROM (${all_requests})
WHERE "timestamp" IS NOT NULL AND url <> ''
GROUP BY day, url
