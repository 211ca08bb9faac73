-- Decoded green trip messages with event time.
SELECT CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.VendorID') AS INTEGER) END AS VendorID, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.lpep_pickup_datetime') AS VARCHAR) END AS lpep_pickup_datetime, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.lpep_dropoff_datetime') AS VARCHAR) END AS lpep_dropoff_datetime, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.store_and_fwd_flag') AS VARCHAR) END AS store_and_fwd_flag, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.RatecodeID') AS INTEGER) END AS RatecodeID, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.PULocationID') AS INTEGER) END AS PULocationID, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.DOLocationID') AS INTEGER) END AS DOLocationID, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.passenger_count') AS INTEGER) END AS passenger_count, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.trip_distance') AS DOUBLE) END AS trip_distance, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.fare_amount') AS DOUBLE) END AS fare_amount, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.extra') AS DOUBLE) END AS extra, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.mta_tax') AS DOUBLE) END AS mta_tax, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.tip_amount') AS DOUBLE) END AS tip_amount, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.tolls_amount') AS DOUBLE) END AS tolls_amount, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.ehail_fee') AS DOUBLE) END AS ehail_fee, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.improvement_surcharge') AS DOUBLE) END AS improvement_surcharge, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.total_amount') AS DOUBLE) END AS total_amount, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.payment_type') AS INTEGER) END AS payment_type, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.trip_type') AS INTEGER) END AS trip_type, CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.congestion_surcharge') AS DOUBLE) END AS congestion_surcharge,
  CASE WHEN regexp_matches(trim(CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.lpep_pickup_datetime') AS VARCHAR) END), '^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?$') THEN TRY_CAST(replace(trim(CASE WHEN v IS NOT NULL THEN TRY_CAST(json_extract_string(v, '$.lpep_pickup_datetime') AS VARCHAR) END), 'T', ' ') AS TIMESTAMP) END AS event_time
FROM (SELECT CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v FROM landed_messages WHERE source = 'green_trips')
