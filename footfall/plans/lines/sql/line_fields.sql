-- Every delivered line with its nine text fields, all empty if it is not valid.
SELECT * EXCLUDE (fields), unnest(fields)
FROM (
    SELECT *, regexp_extract(
        coalesce(raw_log, ''),
        ${line_pattern},
        ['ip', 'timestamp_str', 'method', 'url', 'protocol', 'status_str', 'size_str',
         'referrer', 'user_agent']
    ) AS fields
    FROM (${delivered_lines})
)
