-- Yearly product revenue against mean and previous row.
{star_schema},
y AS (SELECT year(order_date) AS year, product_name, CAST(sum(CAST(sales_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_revenue FROM fp GROUP BY 1, 2),
w AS (SELECT *, CAST(sum(CAST(total_revenue AS DECIMAL(38, 10))) OVER (PARTITION BY product_name) AS DOUBLE) / count(total_revenue) OVER (PARTITION BY product_name) AS avg_revenue,
             lag(total_revenue) OVER (PARTITION BY product_name ORDER BY year) AS prev FROM y)
SELECT year, product_name, total_revenue, avg_revenue,
       CASE WHEN total_revenue >= avg_revenue THEN 'Above Average' ELSE 'Below Average' END AS avg_change,
       CASE WHEN prev IS NULL THEN 'No Change' WHEN total_revenue < prev THEN 'Decrease' ELSE 'Increase' END AS py_change
FROM w
