-- The raw lines, with the time of receipt in UTC.
SELECT line_id, server, make_timestamp(epoch_us(received_at)) AS received_at, raw_log
FROM access_log
