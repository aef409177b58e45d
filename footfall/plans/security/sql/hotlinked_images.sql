WITH embedded AS (
    SELECT *, ${referrer_host} AS referrer_host,
        count(*) OVER (PARTITION BY referrer_host, path) AS uses
    FROM (${archived_requests})
    WHERE regexp_matches(path, '(?i)\.(jpg|jpeg|png|gif|webp)\z') AND status BETWEEN 200 AND 399
)
SELECT referrer_host, count(*) AS requests, count(DISTINCT path) AS images,
    coalesce(sum(size), 0)::BIGINT AS bytes, first(path ORDER BY uses DESC, path) AS top_image
FROM embedded
WHERE referrer_host NOT IN ('', 'www.shop.example')
GROUP BY referrer_host
