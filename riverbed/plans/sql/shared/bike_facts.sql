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
wh AS (SELECT * FROM (WITH w AS (
  SELECT msg_key, CAST(json_extract(decode(value), '$.hourly.time') AS VARCHAR[]) AS t,
         CAST(json_extract(decode(value), '$.hourly.temperature_2m') AS DOUBLE[]) AS temp,
         CAST(json_extract(decode(value), '$.hourly.weather_code') AS BIGINT[]) AS code
  FROM landed_messages WHERE source = 'weather_archive'),
u AS (SELECT msg_key, unnest(t) AS t, unnest(temp) AS temperature, unnest(code) AS code FROM w)
SELECT CAST(try_strptime(t, '%Y-%m-%dT%H:%M') AS TIMESTAMP) AS timestamp, temperature,
       CASE code WHEN 0 THEN 'Clear sky' WHEN 1 THEN 'Mainly clear' WHEN 2 THEN 'Partly cloudy' WHEN 3 THEN 'Overcast'
         WHEN 45 THEN 'Fog' WHEN 48 THEN 'Depositing rime fog' WHEN 51 THEN 'Drizzle: Light' WHEN 53 THEN 'Drizzle: Moderate'
         WHEN 55 THEN 'Drizzle: Dense' WHEN 61 THEN 'Rain: Light' WHEN 63 THEN 'Rain: Moderate' WHEN 65 THEN 'Rain: Heavy'
         WHEN 71 THEN 'Snow fall: Light' WHEN 73 THEN 'Snow fall: Moderate' WHEN 75 THEN 'Snow fall: Heavy'
         WHEN 80 THEN 'Rain showers: Light' WHEN 81 THEN 'Rain showers: Moderate' WHEN 82 THEN 'Rain showers: Violent'
         WHEN 95 THEN 'Thunderstorm: Slight or moderate' WHEN 96 THEN 'Thunderstorm with slight hail'
         WHEN 99 THEN 'Thunderstorm with heavy hail' END AS weather,
       CAST(msg_key AS INTEGER) AS year
FROM u)),
fa AS (
  SELECT c.year, c.month, day(c.started_at) AS started_day, hour(c.started_at) AS started_hour,
         day(c.ended_at) AS ended_day, hour(c.ended_at) AS ended_hour, lower(dayname(c.started_at)) AS weekday,
         c.start_station_name, c.start_station_id, c.start_lat, c.start_lng, c.end_station_name, c.end_station_id,
         c.end_lat, c.end_lng, c.trip_duration, replace(c.rideable_type, '_bike', '') AS rideable_type,
         c.member_casual, wh.temperature, wh.weather
  FROM c JOIN wh ON wh.year = c.year AND month(wh.timestamp) = c.month AND day(wh.timestamp) = day(c.started_at)
                AND hour(wh.timestamp) = hour(c.started_at))
