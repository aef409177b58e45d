WITH RECURSIVE requests AS (${archived_requests}), probes AS (
    SELECT DISTINCT ip, path FROM requests
    WHERE status = 404 AND referrer = '-' AND path <> ''
        AND path NOT IN (SELECT path FROM requests WHERE status BETWEEN 200 AND 399)
), rare AS (
    SELECT * FROM probes QUALIFY count(*) OVER (PARTITION BY path) BETWEEN 2 AND 20
), links AS MATERIALIZED (
    SELECT DISTINCT one.ip, two.ip AS other FROM rare one JOIN rare two USING (path)
), reachable AS (
    SELECT ip, other FROM links
    UNION
    SELECT reachable.ip, links.other FROM reachable JOIN links ON links.ip = reachable.other
)
SELECT ip, group_ip, count(*) OVER (PARTITION BY group_ip) AS group_size, rare_paths
FROM (SELECT ip, min(other) AS group_ip FROM reachable GROUP BY ip)
JOIN (SELECT ip, count(*) AS rare_paths FROM rare GROUP BY ip) USING (ip)
