SELECT method,
    array_to_string(
        [if(regexp_full_match(segment, '[0-9]+|[0-9A-Fa-f-]{16,}'), '{id}', segment)
            FOR segment IN string_split(path, '/')],
        '/'
    ) AS endpoint,
    count(*) AS requests,
    count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors,
    (client_errors + server_errors) / requests AS error_rate,
    coalesce(sum(size), 0)::BIGINT AS bytes
FROM (${logged_requests})
WHERE path <> ''
GROUP BY 1, 2
