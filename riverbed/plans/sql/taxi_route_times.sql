-- Trips, median travel time and the time within which nine of ten trips end, per pair of zones.
{taxi_facts},
t AS (SELECT pickup_locationid, dropoff_locationid,
             (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000 AS seconds
      FROM f WHERE dropoff_datetime > pickup_datetime),
r AS (SELECT *, row_number() OVER (PARTITION BY pickup_locationid, dropoff_locationid ORDER BY seconds) AS place,
             count(*) OVER (PARTITION BY pickup_locationid, dropoff_locationid) AS trips FROM t)
SELECT pickup_locationid, dropoff_locationid, count(*) AS trip_count,
       min(seconds) FILTER (place * 2 >= trips) AS typical_seconds, min(seconds) FILTER (place * 10 >= trips * 9) AS slow_seconds
FROM r GROUP BY ALL
