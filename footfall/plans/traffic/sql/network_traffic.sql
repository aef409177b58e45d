WITH requests AS MATERIALIZED (${logged_requests}), addresses AS (
    SELECT ip, ((o[1] * 256 + o[2]) * 256 + o[3]) * 256 + o[4] AS number
    FROM (
        SELECT DISTINCT ip, try_cast(string_split(ip, '.') AS BIGINT[]) AS o
        FROM requests WHERE regexp_full_match(ip, '(\d{1,3}\.){3}\d{1,3}')
    )
    WHERE list_max(o) <= 255
), owners AS (
    SELECT ip, provider
    FROM addresses JOIN ip_ranges ON number BETWEEN first_address AND last_address
    QUALIFY row_number() OVER (
        PARTITION BY ip ORDER BY last_address::HUGEINT - first_address, range_id
    ) = 1
)
SELECT provider, count(*) AS requests, count(DISTINCT ip) AS hosts,
    count(*) FILTER (status BETWEEN 400 AND 599) AS errors, coalesce(sum(size), 0)::BIGINT AS bytes
FROM requests LEFT JOIN owners USING (ip)
GROUP BY ALL
