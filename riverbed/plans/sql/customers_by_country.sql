-- Customers per country.
{star_schema}
SELECT country, count(*) AS customer_count FROM dc GROUP BY country
