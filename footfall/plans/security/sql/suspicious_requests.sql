WITH RECURSIVE requests AS MATERIALIZED (${logged_requests}), decoded AS (
    SELECT DISTINCT url, url AS text, 0 AS passes FROM requests
    UNION ALL
    SELECT url,
        array_to_string(
            [CASE WHEN length(unit) = 3 THEN chr(('0x' || unit[2:])::INTEGER) ELSE unit END
                FOR unit IN regexp_extract_all(text, '(?s)%[0-7][0-9A-Fa-f]|.')],
            ''
        ),
        passes + 1
    FROM decoded WHERE passes < 2
), plain AS (
    SELECT url,
        translate(text, '+ABCDEFGHIJKLMNOPQRSTUVWXYZ', ' abcdefghijklmnopqrstuvwxyz') AS text
    FROM decoded WHERE passes = 2
), signatures(signature, sign) AS (
    VALUES ('traversal', '../'), ('script', '<script'), ('sql', 'union select'),
        ('null_byte', chr(0))
)
SELECT ip, signature, count(*) AS requests,
    count(*) FILTER (status BETWEEN 200 AND 299) AS served, min(url) AS example_url
FROM plain JOIN signatures ON contains(text, sign) JOIN requests USING (url)
GROUP BY ALL
