WITH rejected AS (
    SELECT row_number() OVER () AS delivery, line_id, raw_log,
        regexp_replace(raw_log, '^[[:space:]]+|[[:space:]]+\z', '', 'g') AS line
    FROM (${typed_lines}) WHERE NOT valid
), attempts AS (
    SELECT delivery, line_id, unnest(options, max_depth := 2), generate_subscripts(options, 1) AS turn
    FROM (
        SELECT *, [
            {repair: 'trimmed', parts: [line]},
            {repair: 'common_format', parts: [line || ' "-" "-"']},
            {repair: 'empty_agent', parts: [regexp_replace(line, '""\z', '"-"')]},
            {repair: 'escaped_quotes', parts: [replace(line, '\"', '%22')]},
            {repair: 'virtual_host', parts: [regexp_replace(line, '^[^[:space:]]*:[0-9]+ ', '')]},
            {repair: 'extra_fields', parts: [regexp_replace(line, '[^"]+\z', '')]}
        ] || [
            {repair: 'glued', parts: [line[:place], line[place + 1:]]}
            FOR place IN generate_series(1, coalesce(length(line), 0)) IF line[place] = '"'
        ] || [{repair: 'none', parts: [raw_log]}] AS options
        FROM rejected
    )
), chosen AS (
    SELECT * FROM attempts
    WHERE repair = 'none' OR list_bool_and([regexp_matches(text, ${line_pattern}) FOR text IN parts])
    QUALIFY row_number() OVER (PARTITION BY delivery ORDER BY turn) = 1
)
SELECT line_id, generate_subscripts(parts, 1)::INTEGER AS part, repair, unnest(parts) AS raw_log
FROM chosen
