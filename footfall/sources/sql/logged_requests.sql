-- The valid lines as requests, with their delivery and path.
SELECT *, split_part(url, '?', 1) AS path FROM (${typed_lines}) WHERE valid
