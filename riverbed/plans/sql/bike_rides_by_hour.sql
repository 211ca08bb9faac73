-- Rides per start hour.
{bike_facts}
SELECT started_hour, count(*) AS ride_count FROM fa GROUP BY 1
