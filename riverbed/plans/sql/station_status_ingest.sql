-- Every status message with broker time as event time.
SELECT station_id, num_docks_available, num_bikes_disabled, num_ebikes_available, is_renting, num_docks_disabled, num_bikes_available, is_returning, event_time FROM (SELECT CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.station_id') AS VARCHAR) END AS station_id, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_docks_available') AS INTEGER) END AS num_docks_available, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_bikes_disabled') AS INTEGER) END AS num_bikes_disabled, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_ebikes_available') AS INTEGER) END AS num_ebikes_available, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.is_renting') AS INTEGER) END AS is_renting, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_docks_disabled') AS INTEGER) END AS num_docks_disabled, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.num_bikes_available') AS INTEGER) END AS num_bikes_available, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.is_returning') AS INTEGER) END AS is_returning, received_at AS event_time, broker_offset, msg_id FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v, * FROM landed_messages WHERE source = 'station_status'))
