-- Every delivered line with its validity, status, size and time.
WITH offsets AS (
    SELECT *,
        try_cast(substr(timestamp_str, 23, 2) AS INTEGER) * 60
            + try_cast(substr(timestamp_str, 25, 2) AS INTEGER) AS offset_minutes
    FROM (${line_fields})
)
SELECT * EXCLUDE (offset_minutes),
    ip <> '' AS valid,
    try_cast(status_str AS INTEGER) AS status,
    CASE WHEN size_str = '-' THEN 0
        WHEN regexp_full_match(size_str, '[+-]?[0-9]+') THEN try_cast(size_str AS BIGINT)
    END AS size,
    CASE WHEN offset_minutes <= 18 * 60 AND regexp_full_match(
            timestamp_str, '\d\d/[A-Za-z]{3}/\d{4}:([01]\d|2[0-3])(:[0-5]\d){2} [+-]\d\d[0-5]\d')
        THEN try_strptime(left(timestamp_str, 20), '%d/%b/%Y:%H:%M:%S')
            - to_minutes(offset_minutes * if(substr(timestamp_str, 22, 1) = '-', -1, 1))
    END AS "timestamp"
FROM offsets
