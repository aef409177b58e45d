-- The archive, with times in UTC and each request's path.
SELECT * REPLACE (make_timestamp(epoch_us("timestamp")) AS "timestamp"),
    split_part(url, '?', 1) AS path
FROM request_archive
