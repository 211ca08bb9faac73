-- Staged green feed: survivor per (vendor, pickup) is the least row by the other raw columns.
WITH ranked AS (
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
