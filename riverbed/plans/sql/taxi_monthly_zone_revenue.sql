-- Monthly revenue per pickup zone, month and service.
{taxi_facts}
SELECT pickup_zone AS revenue_zone, date_trunc('month', pickup_datetime) AS revenue_month, service_type,
       CAST(sum(CAST(fare_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue_monthly_fare, CAST(sum(CAST(extra AS DECIMAL(38, 10))) AS DOUBLE) AS revenue_monthly_extra,
       CAST(sum(CAST(mta_tax AS DECIMAL(38, 10))) AS DOUBLE) AS revenue_monthly_mta_tax, CAST(sum(CAST(tip_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue_monthly_tip_amount,
       CAST(sum(CAST(tolls_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue_monthly_tolls_amount, CAST(sum(CAST(ehail_fee AS DECIMAL(38, 10))) AS DOUBLE) AS revenue_monthly_ehail_fee,
       CAST(sum(CAST(improvement_surcharge AS DECIMAL(38, 10))) AS DOUBLE) AS revenue_monthly_improvement_surcharge,
       CAST(sum(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue_monthly_total_amount, count(*) AS total_monthly_trips,
       avg(passenger_count) AS avg_monthly_passenger_count, (CAST(sum(CAST(trip_distance AS DECIMAL(38, 10))) AS DOUBLE) / count(trip_distance)) AS avg_monthly_trip_distance
FROM f GROUP BY 1, 2, 3
