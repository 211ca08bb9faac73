-- Customer segments by spend and month-part lifespan.
{star_schema},
c AS (
  SELECT customer_key, CAST(sum(CAST(sales_amount AS DECIMAL(38, 10))) AS DOUBLE) AS spending,
         (year(max(order_date)) * 12 + month(max(order_date))) - (year(min(order_date)) * 12 + month(min(order_date))) AS m
  FROM fa GROUP BY customer_key),
s AS (SELECT CASE WHEN 1 + m % 12 >= 12 AND spending >= 5000 THEN 'VIP' WHEN 1 + m % 12 >= 12 THEN 'Regular' ELSE 'New' END AS segment FROM c)
SELECT segment, count(*) AS customer_count FROM s GROUP BY segment
