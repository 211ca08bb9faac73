-- Five busiest pickup stations.
{bike_facts}
SELECT start_station_name, count(*) AS pickup_count FROM fa WHERE start_station_name IS NOT NULL GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 5
