-- The clicks from one listed page to another.
SELECT source, target, count(*) AS clicks
FROM (
    SELECT ${referrer_path} AS source, path AS target FROM (${archived_requests})
    WHERE method = 'GET' AND status IN (200, 304) AND ${referrer_host} = 'www.shop.example'
)
WHERE source <> target
    AND source IN (SELECT path FROM site_pages) AND target IN (SELECT path FROM site_pages)
GROUP BY ALL
