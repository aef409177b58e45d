SELECT count(*) AS error_count FROM (${error_requests})
