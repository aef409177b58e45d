SELECT status, requests, sizes[1] AS min_size,
    sizes[(50 * requests + 99) // 100] AS p50,
    sizes[(95 * requests + 99) // 100] AS p95,
    sizes[(99 * requests + 99) // 100] AS p99,
    sizes[requests] AS max_size, mean_size
FROM (
    SELECT status, count(*) AS requests, list(size ORDER BY size) AS sizes, avg(size) AS mean_size
    FROM request_archive WHERE size IS NOT NULL GROUP BY status
)
