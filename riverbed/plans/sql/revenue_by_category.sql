-- Revenue per category.
{star_schema}
SELECT category, CAST(sum(CAST(sales_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_revenue FROM fp GROUP BY category
