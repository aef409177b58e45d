WITH pieces AS (
    SELECT request, unnest(string_split(substr(url, strpos(url, '?') + 1), '&')) AS piece
    FROM (SELECT row_number() OVER () AS request, url FROM request_archive WHERE contains(url, '?'))
), parameters AS (
    SELECT request, split_part(piece, '=', 1) AS name, substr(piece, length(name) + 2) AS value
    FROM pieces
)
SELECT name, count(DISTINCT request) AS requests, count(*) AS occurrences,
    count(DISTINCT value) AS distinct_values, first(value ORDER BY uses DESC, value) AS top_value
FROM (SELECT *, count(*) OVER (PARTITION BY name, value) AS uses FROM parameters WHERE name <> '')
GROUP BY name
