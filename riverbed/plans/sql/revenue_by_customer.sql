-- Revenue per customer.
{star_schema}
SELECT fa.customer_key, dc.first_name, dc.last_name, CAST(sum(CAST(sales_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_revenue
FROM fa JOIN dc USING (customer_key) GROUP BY fa.customer_key, dc.first_name, dc.last_name
