-- Hourly weather rows.
WITH w AS (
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
FROM u
