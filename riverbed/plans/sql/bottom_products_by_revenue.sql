-- Five names with the lowest revenue.
{star_schema}
SELECT product_name, CAST(sum(CAST(sales_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_revenue FROM fp GROUP BY 1 ORDER BY 2, 1 LIMIT 5
