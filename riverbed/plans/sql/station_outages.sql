-- Unbroken runs of a station's status messages without bikes, or without free docks.
WITH decoded AS (
    SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v, received_at, msg_id
    FROM landed_messages WHERE source = 'station_status'
), polls AS (
    SELECT json_extract_string(v, '$.station_id') AS station_id, kind, received_at, msg_id,
        TRY_CAST(json_extract_string(v, CASE kind WHEN 'no_bikes' THEN '$.num_bikes_available' ELSE '$.num_docks_available' END) AS INTEGER) AS free
    FROM decoded, (VALUES ('no_bikes'), ('no_docks')) AS kinds(kind)
), marked AS (
    SELECT *, lead(received_at) OVER w AS following, count(*) FILTER (free <> 0) OVER w AS earlier_free
    FROM polls WHERE station_id IS NOT NULL AND free IS NOT NULL
    WINDOW w AS (PARTITION BY station_id, kind ORDER BY received_at, msg_id)
)
SELECT station_id, kind, first(msg_id ORDER BY received_at, msg_id) AS first_msg_id, min(received_at) AS started_at,
    last(following ORDER BY received_at, msg_id) AS ended_at, count(*) AS message_count
FROM marked WHERE free = 0 GROUP BY station_id, kind, earlier_free
