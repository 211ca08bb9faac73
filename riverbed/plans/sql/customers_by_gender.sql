-- Customers per gender.
{star_schema}
SELECT gender, count(*) AS customer_count FROM dc GROUP BY gender
