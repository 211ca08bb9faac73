-- Cumulative revenue by month.
{star_schema},
m AS (SELECT CAST(date_trunc('month', order_date) AS DATE) AS order_month, CAST(sum(CAST(sales_amount AS DECIMAL(38, 10))) AS DOUBLE) AS s FROM fa GROUP BY 1)
SELECT order_month, CAST(sum(CAST(s AS DECIMAL(38, 10))) OVER (ORDER BY order_month) AS DOUBLE) AS running_total_sales FROM m
