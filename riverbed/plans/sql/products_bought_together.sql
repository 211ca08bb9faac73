-- Pairs of products that share an order, with their lift over chance.
WITH items AS (
    SELECT DISTINCT NULLIF(trim(sls_ord_num), '') AS ord, NULLIF(trim(sls_prd_key), '') AS product FROM crm_sales_details
    WHERE NULLIF(trim(sls_ord_num), '') IS NOT NULL AND NULLIF(trim(sls_prd_key), '') IS NOT NULL
), sizes AS (SELECT product, count(*) AS orders FROM items GROUP BY product)
SELECT a.product AS product_a, b.product AS product_b, count(*) AS order_count, any_value(sa.orders) AS orders_a, any_value(sb.orders) AS orders_b,
    count(*) * (SELECT count(DISTINCT ord) FROM items) / CAST(any_value(sa.orders) * any_value(sb.orders) AS DOUBLE) AS lift
FROM items a JOIN items b ON a.ord = b.ord AND a.product < b.product
JOIN sizes sa ON sa.product = a.product JOIN sizes sb ON sb.product = b.product
GROUP BY a.product, b.product
