-- Order date span.
{star_schema}
SELECT min(order_date) AS first_date, max(order_date) AS last_date, year(max(order_date)) - year(min(order_date)) AS year_range FROM fa
