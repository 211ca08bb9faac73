-- Electric and classic rides per month.
{bike_facts}
SELECT month, count(*) FILTER (WHERE rideable_type = 'electric') AS electric_ride_count,
       avg(trip_duration) FILTER (WHERE rideable_type = 'electric') AS avg_electric_tripduration,
       count(*) FILTER (WHERE rideable_type = 'classic') AS classic_ride_count,
       avg(trip_duration) FILTER (WHERE rideable_type = 'classic') AS avg_classic_tripduration
FROM fa GROUP BY month
