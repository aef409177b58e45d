-- Each line's first delivery, if that is valid.
SELECT * FROM (${typed_lines})
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY received_at) = 1 AND valid
