-- Headline figures.
{star_schema}
SELECT CAST(sum(CAST(sales_amount AS DECIMAL(38, 10))) AS DOUBLE) AS total_sales, sum(quantity) AS total_quantity, (CAST(sum(CAST(price AS DECIMAL(38, 10))) AS DOUBLE) / count(price)) AS avg_price,
       count(DISTINCT order_number) AS order_count, count(DISTINCT customer_key) AS buyer_count,
       (SELECT count(*) FROM dp) AS product_count, (SELECT count(*) FROM dc) AS customer_count FROM fa
