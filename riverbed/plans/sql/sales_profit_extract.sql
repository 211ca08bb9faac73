-- Numbered extract with profit.
{star_schema},
r AS (
  SELECT fp.order_number, fp.order_date, fp.shipping_date, fp.customer_key,
         dc.first_name || ' ' || dc.last_name AS customer_name, dc.country, dc.marital_status, dc.gender,
         fp.product_key, fp.category, fp.subcategory, fp.product_name, fp.product_cost, fp.sales_amount, fp.quantity,
         fp.sales_amount - fp.product_cost * fp.quantity AS profit
  FROM fp JOIN dc USING (customer_key))
SELECT row_number() OVER (ORDER BY order_number, product_key, customer_key, order_date, shipping_date, customer_name,
       country, marital_status, gender, category, subcategory, product_name, product_cost, sales_amount, quantity, profit) AS row_id, *
FROM r
