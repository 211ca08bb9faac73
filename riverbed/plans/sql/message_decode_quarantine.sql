-- Landed messages that are not valid JSON of their source's shape or lack a required field.
WITH m AS (
  SELECT msg_id, source, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v
  FROM landed_messages
  WHERE source IN ('station_information', 'station_status', 'ticks', 'green_trips', 'weather_archive', 'people_search')),
c AS (
  SELECT msg_id, source,
    CASE
      WHEN v IS NULL THEN 'malformed'
      WHEN source = 'people_search' AND json_type(v) <> 'ARRAY' THEN 'malformed'
      WHEN source <> 'people_search' AND json_type(v) <> 'OBJECT' THEN 'malformed'
      WHEN source IN ('station_information', 'station_status') AND json_extract_string(v, '$.station_id') IS NULL THEN 'missing:station_id'
      WHEN source = 'ticks' AND TRY_CAST(json_extract_string(v, '$.test_data') AS INTEGER) IS NULL THEN 'missing:test_data'
      WHEN source = 'ticks' AND TRY_CAST(json_extract_string(v, '$.event_timestamp') AS DECIMAL(30, 9)) IS NULL THEN 'missing:event_timestamp'
      WHEN source = 'green_trips' AND NOT coalesce(regexp_matches(trim(json_extract_string(v, '$.lpep_pickup_datetime')),
           '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$')
           AND TRY_CAST(replace(trim(json_extract_string(v, '$.lpep_pickup_datetime')), 'T', ' ') AS TIMESTAMP) IS NOT NULL, false)
        THEN 'missing:lpep_pickup_datetime'
    END AS reason
  FROM m)
SELECT msg_id, source, reason FROM c WHERE reason IS NOT NULL
