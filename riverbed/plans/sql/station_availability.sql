-- Known stations with their latest bike counts.
WITH li AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_time DESC, broker_offset DESC NULLS LAST, msg_id DESC) AS rn
      FROM (SELECT CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.station_id') AS VARCHAR) END AS station_id, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.name') AS VARCHAR) END AS name, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.longitude') AS DOUBLE) END AS longitude, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.latitude') AS DOUBLE) END AS latitude, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.capacity') AS INTEGER) END AS capacity, received_at AS event_time, broker_offset, msg_id FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v, * FROM landed_messages WHERE source = 'station_information')) WHERE station_id IS NOT NULL) WHERE rn = 1),
ls AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY station_id ORDER BY event_time DESC, broker_offset DESC NULLS LAST, msg_id DESC) AS rn
      FROM (SELECT CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.station_id') AS VARCHAR) END AS station_id, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_docks_available') AS INTEGER) END AS num_docks_available, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_bikes_disabled') AS INTEGER) END AS num_bikes_disabled, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_ebikes_available') AS INTEGER) END AS num_ebikes_available, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.is_renting') AS INTEGER) END AS is_renting, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_docks_disabled') AS INTEGER) END AS num_docks_disabled, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_bikes_available') AS INTEGER) END AS num_bikes_available, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.is_returning') AS INTEGER) END AS is_returning, received_at AS event_time, broker_offset, msg_id FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v, * FROM landed_messages WHERE source = 'station_status')) WHERE station_id IS NOT NULL) WHERE rn = 1)
SELECT ls.station_id, li.name, li.latitude, li.longitude, ls.num_bikes_available FROM ls JOIN li USING (station_id)
