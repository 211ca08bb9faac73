-- Top hour and weather groups per month, ties kept.
{bike_facts},
g AS (SELECT month, started_hour AS peak_hour, weather, count(*) AS ride_count, (CAST(sum(CAST(temperature AS DECIMAL(38, 10))) AS DOUBLE) / count(temperature)) AS avg_temp FROM fa GROUP BY 1, 2, 3),
r AS (SELECT *, rank() OVER (PARTITION BY month ORDER BY ride_count DESC) AS rk FROM g)
SELECT month, peak_hour, weather, ride_count, avg_temp FROM r WHERE rk <= 5
