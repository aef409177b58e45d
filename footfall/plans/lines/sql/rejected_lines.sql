SELECT line_id, server, received_at, raw_log,
    CASE WHEN raw_log IS NULL THEN 'missing'
        WHEN regexp_full_match(raw_log, '[[:space:]]*') THEN 'blank'
        WHEN regexp_full_match(
            raw_log,
            '([^[:space:]]+ ){3}\[[\w:/]+[ \t\v\f][+-]\d{4}\]'
                || ' "[^[:space:]]+ [^[:space:]]*[ \t\v\f]*[^[:space:]]*" \d{3} [^[:space:]]+'
        ) THEN 'common_format'
        ELSE 'malformed'
    END AS reason
FROM (${typed_lines})
WHERE NOT valid
