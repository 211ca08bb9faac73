-- Declared tests on staged feeds: zone relationships and accepted payment codes.
WITH y AS (WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendorid, tpep_pickup_datetime
    ORDER BY tpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
             ratecodeid NULLS FIRST, store_and_fwd_flag NULLS FIRST, pulocationid NULLS FIRST,
             dolocationid NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
             mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
             improvement_surcharge NULLS FIRST, total_amount NULLS FIRST, congestion_surcharge NULLS FIRST,
             airport_fee NULLS FIRST, cbd_congestion_fee NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS rn
  FROM yellow_trips WHERE vendorid IS NOT NULL
)
SELECT md5(concat_ws('-', CAST(vendorid AS VARCHAR), strftime(tpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'))) AS tripid,
       CAST(vendorid AS INTEGER) AS vendorid, CAST(ratecodeid AS INTEGER) AS ratecodeid,
       CAST(pulocationid AS INTEGER) AS pickup_locationid, CAST(dolocationid AS INTEGER) AS dropoff_locationid,
       tpep_pickup_datetime AS pickup_datetime, tpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
       1 AS trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, 0.0::DOUBLE AS ehail_fee,
       improvement_surcharge, total_amount, CAST(coalesce(payment_type, 0) AS INTEGER) AS payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description
FROM ranked WHERE rn = 1
), g AS (WITH ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY vendorid, lpep_pickup_datetime
    ORDER BY lpep_dropoff_datetime NULLS FIRST, passenger_count NULLS FIRST, trip_distance NULLS FIRST,
             ratecodeid NULLS FIRST, store_and_fwd_flag NULLS FIRST, pulocationid NULLS FIRST,
             dolocationid NULLS FIRST, payment_type NULLS FIRST, fare_amount NULLS FIRST, extra NULLS FIRST,
             mta_tax NULLS FIRST, tip_amount NULLS FIRST, tolls_amount NULLS FIRST,
             improvement_surcharge NULLS FIRST, total_amount NULLS FIRST, congestion_surcharge NULLS FIRST,
             ehail_fee NULLS FIRST, trip_type NULLS FIRST, cbd_congestion_fee NULLS FIRST, year NULLS FIRST, month NULLS FIRST) AS rn
  FROM green_trips WHERE vendorid IS NOT NULL
)
SELECT md5(concat_ws('-', CAST(vendorid AS VARCHAR), strftime(lpep_pickup_datetime, '%Y-%m-%d %H:%M:%S.%f'))) AS tripid,
       CAST(vendorid AS INTEGER) AS vendorid, CAST(ratecodeid AS INTEGER) AS ratecodeid,
       CAST(pulocationid AS INTEGER) AS pickup_locationid, CAST(dolocationid AS INTEGER) AS dropoff_locationid,
       lpep_pickup_datetime AS pickup_datetime, lpep_dropoff_datetime AS dropoff_datetime,
       store_and_fwd_flag, CAST(passenger_count AS INTEGER) AS passenger_count, trip_distance,
       1 AS trip_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount, 0.0::DOUBLE AS ehail_fee,
       improvement_surcharge, total_amount, CAST(coalesce(payment_type, 0) AS INTEGER) AS payment_type,
       CASE payment_type WHEN 1 THEN 'Credit card' WHEN 2 THEN 'Cash' WHEN 3 THEN 'No charge'
            WHEN 4 THEN 'Dispute' WHEN 5 THEN 'Unknown' WHEN 6 THEN 'Voided trip' END AS payment_type_description
FROM ranked WHERE rn = 1
),
s AS (SELECT 'stg_yellow_trips' AS model, * FROM y UNION ALL SELECT 'stg_green_trips' AS model, * FROM g),
c AS (
  SELECT model,
    count(*) FILTER (WHERE pickup_locationid IS NOT NULL AND pickup_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS pu,
    count(*) FILTER (WHERE dropoff_locationid IS NOT NULL AND dropoff_locationid NOT IN (SELECT locationid FROM taxi_zones)) AS dof,
    count(*) FILTER (WHERE payment_type IS NOT NULL AND payment_type NOT IN (0, 1, 2, 3, 4, 5, 6)) AS pay
  FROM s GROUP BY model),
t AS (
  SELECT model, 'relationships' AS test, 'pickup_locationid' AS column_name, 'warn' AS severity, pu AS failures FROM c
  UNION ALL SELECT model, 'relationships', 'dropoff_locationid',
    CASE WHEN model = 'stg_green_trips' THEN 'error' ELSE 'warn' END, dof FROM c
  UNION ALL SELECT model, 'accepted_values', 'payment_type', 'warn', pay FROM c)
SELECT model, test, column_name, severity, failures, CASE WHEN failures = 0 THEN 'pass' ELSE severity END AS status FROM t
