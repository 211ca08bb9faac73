-- Departures, arrivals and net flow per station and day over cleaned trips.
WITH c AS (SELECT rideable_type, started_at, ended_at, start_station_name, start_station_id, end_station_name, end_station_id,
         start_lat, start_lng, end_lat, end_lng,
         CASE WHEN member_casual IS NULL THEN 'unknown' WHEN lower(member_casual) = 'customer' THEN 'casual'
              WHEN lower(member_casual) = 'subscriber' THEN 'member' ELSE lower(member_casual) END AS member_casual,
         CAST(epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) AS BIGINT) AS trip_duration,
         year, month
  FROM bike_trips
  WHERE started_at IS NOT NULL AND ended_at IS NOT NULL AND start_station_name IS NOT NULL AND start_lat IS NOT NULL
    AND start_lng IS NOT NULL AND end_lat IS NOT NULL AND end_lng IS NOT NULL
    AND start_station_id <> end_station_id
    AND epoch(date_trunc('second', ended_at)) - epoch(date_trunc('second', started_at)) > 60),
m AS (SELECT start_station_id AS station_id, CAST(started_at AS DATE) AS day, 1 AS dep, 0 AS arr FROM c
      UNION ALL SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM c)
SELECT station_id, day, sum(dep) AS departures, sum(arr) AS arrivals, sum(dep) - sum(arr) AS net_flow
FROM m WHERE station_id IS NOT NULL GROUP BY station_id, day
