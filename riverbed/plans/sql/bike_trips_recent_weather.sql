-- Cleaned trips with the latest reading of the three hours before their start.
{bike_facts},
r AS (SELECT DISTINCT ON (timestamp) timestamp AS reading_time, temperature, weather FROM wh
      WHERE temperature IS NOT NULL AND timestamp IS NOT NULL ORDER BY timestamp, temperature, weather NULLS FIRST)
SELECT started_at, ended_at, start_station_id, end_station_id, rideable_type, member_casual, trip_duration,
       reading_time, temperature, weather
FROM c ASOF JOIN r ON c.started_at >= r.reading_time
WHERE started_at <= reading_time + INTERVAL 3 HOUR
