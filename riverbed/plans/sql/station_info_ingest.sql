-- One current information row per station.
WITH li AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_time DESC, broker_offset DESC NULLS LAST, msg_id DESC) AS rn
      FROM (SELECT CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.station_id') AS VARCHAR) END AS station_id, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.name') AS VARCHAR) END AS name, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.longitude') AS DOUBLE) END AS longitude, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.latitude') AS DOUBLE) END AS latitude, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.capacity') AS INTEGER) END AS capacity, received_at AS event_time, broker_offset, msg_id FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v, * FROM landed_messages WHERE source = 'station_information')) WHERE station_id IS NOT NULL) WHERE rn = 1)
SELECT station_id, name, longitude, latitude, capacity, event_time FROM li
