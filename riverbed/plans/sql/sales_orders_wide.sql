-- Order lines keeping the cheapest product version.
{star_schema},
j AS (
  SELECT li.sls_ord_num AS order_number, li.sls_order_dt AS order_date, li.sls_ship_dt AS shipping_date, dc.customer_key,
         dc.first_name || ' ' || dc.last_name AS customer_name, dc.country, dc.marital_status, dc.gender, dp.product_key,
         dp.category, dp.subcategory, dp.product_name, dp.cost AS product_cost, li.sls_sales AS sales_amount,
         li.sls_quantity AS quantity, li.sls_price AS price, dp.product_number,
         min(dp.cost) OVER (PARTITION BY li.sls_ord_num, dp.product_number) AS min_cost
  FROM li JOIN dp ON li.sls_prd_key = dp.product_number JOIN dc ON li.sls_cust_id = dc.customer_id),
k AS (SELECT * EXCLUDE (product_number, min_cost) FROM j WHERE product_cost = min_cost)
SELECT row_number() OVER (ORDER BY order_number, product_key, customer_key, order_date, shipping_date, customer_name, country,
       marital_status, gender, category, subcategory, product_name, product_cost, sales_amount, quantity, price) AS id, *
FROM k
