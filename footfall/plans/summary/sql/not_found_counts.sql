SELECT url, count(*) AS count FROM (${not_found_requests}) GROUP BY ALL
