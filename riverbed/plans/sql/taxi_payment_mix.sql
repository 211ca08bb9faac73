-- Trips, revenue and tip share per pickup month, service and payment label.
{taxi_facts}
SELECT date_trunc('month', pickup_datetime) AS pickup_month, service_type,
       coalesce(payment_type_description, 'Not recorded') AS payment_label, count(*) AS trips,
       CAST(sum(CAST(total_amount AS DECIMAL(38, 10))) AS DOUBLE) AS revenue, CASE WHEN CAST(sum(CAST(fare_amount AS DECIMAL(38, 10))) AS DOUBLE) = 0 THEN NULL ELSE CAST(sum(CAST(tip_amount AS DECIMAL(38, 10))) AS DOUBLE) / CAST(sum(CAST(fare_amount AS DECIMAL(38, 10))) AS DOUBLE) END AS tip_share
FROM f GROUP BY 1, 2, 3
