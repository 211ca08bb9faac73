-- Products and mean cost per category.
{star_schema}
SELECT category, count(*) AS product_count, (CAST(sum(CAST(cost AS DECIMAL(38, 10))) AS DOUBLE) / count(cost)) AS avg_cost FROM dp GROUP BY category
