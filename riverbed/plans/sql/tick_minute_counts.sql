-- Minute counts per key, dropping rows late against a one-second watermark.
WITH t AS (SELECT CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.test_data') AS INTEGER) END AS test_data,
       TIMESTAMPTZ '1970-01-01 00:00:00+00' + to_microseconds(CAST(floor(TRY_CAST(json_extract_string(v, '$.event_timestamp') AS DECIMAL(30, 9)) * 1000) AS BIGINT)) AS event_time,
       received_at, broker_offset, msg_id
FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v, * FROM landed_messages WHERE source = 'ticks')
WHERE v IS NOT NULL AND TRY_CAST(json_extract_string(v, '$.event_timestamp') AS DECIMAL(30, 9)) IS NOT NULL),
s AS (SELECT *, max(event_time) OVER (ORDER BY received_at, broker_offset, msg_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen FROM t),
k AS (SELECT * FROM s WHERE seen IS NULL OR date_trunc('minute', event_time) + INTERVAL 1 MINUTE > seen - INTERVAL 1 SECOND)
SELECT date_trunc('minute', event_time) AS event_hour, test_data, count(*) AS num_hits FROM k GROUP BY 1, 2
