-- Five busiest drop-off stations.
{bike_facts}
SELECT end_station_name, count(*) AS dropoff_count FROM fa WHERE end_station_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
