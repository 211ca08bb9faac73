-- Sales per year and month.
{star_schema}
SELECT year(order_date) AS year, month(order_date) AS month, CAST(sum(CAST(sales_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_sales,
       sum(quantity) AS total_quantity, count(DISTINCT customer_key) AS total_customers FROM fa GROUP BY 1, 2
