-- Sales, cost and profit per month and category, each line valued at the version valid when it was ordered.
{star_schema},
numbered AS (SELECT *, row_number() OVER () AS line FROM li),
valued AS (
  SELECT line, sls_order_dt, sls_sales, sls_quantity, category, cost,
         row_number() OVER (PARTITION BY line ORDER BY start_date > sls_order_dt,
             CASE WHEN start_date <= sls_order_dt THEN start_date END DESC, start_date, product_id DESC) AS choice
  FROM numbered JOIN dp ON sls_prd_key = product_number)
SELECT CAST(date_trunc('month', sls_order_dt) AS DATE) AS order_month, category,
       coalesce(sum(sls_sales), 0) AS total_sales, sum(cost * sls_quantity) AS total_cost,
       coalesce(sum(sls_sales), 0) - sum(cost * sls_quantity) AS total_profit
FROM valued WHERE choice = 1 GROUP BY ALL
