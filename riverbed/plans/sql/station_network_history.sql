-- Free bikes and docks of all known stations at every full quarter hour, from their last known status.
WITH decoded AS (
    SELECT source, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v, received_at, broker_offset, msg_id
    FROM landed_messages WHERE source IN ('station_status', 'station_information')
), known AS (
    SELECT DISTINCT json_extract_string(v, '$.station_id') AS station_id FROM decoded WHERE source = 'station_information'
), polls AS (
    SELECT json_extract_string(v, '$.station_id') AS station_id, received_at, broker_offset, msg_id,
        TRY_CAST(json_extract_string(v, '$.num_bikes_available') AS INTEGER) AS bikes,
        TRY_CAST(json_extract_string(v, '$.num_docks_available') AS INTEGER) AS docks
    FROM decoded SEMI JOIN known ON json_extract_string(v, '$.station_id') = station_id WHERE source = 'station_status'
), spans AS (
    SELECT *, lead(received_at) OVER (PARTITION BY station_id ORDER BY received_at, broker_offset NULLS FIRST, msg_id) AS following FROM polls
), bounds AS (
    SELECT (epoch_us(min(received_at)) + 899999999) // 900000000 AS first, (epoch_us(max(received_at)) + 899999999) // 900000000 AS last FROM polls
), instants AS (
    SELECT to_timestamp(unnest(range(first, last + 1)) * 900) AS instant FROM bounds
)
SELECT instant, count(*) AS station_count, CAST(coalesce(sum(bikes), 0) AS BIGINT) AS bikes_available,
    CAST(coalesce(sum(docks), 0) AS BIGINT) AS docks_available
FROM instants JOIN spans ON received_at <= instant AND (following IS NULL OR following > instant) GROUP BY instant
