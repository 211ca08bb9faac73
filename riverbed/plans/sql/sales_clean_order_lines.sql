-- Cleaned CRM order lines: repaired amounts and parsed dates.
WITH p AS (SELECT *, coalesce(abs(sls_price), CASE WHEN sls_quantity = 0 THEN NULL ELSE sls_sales / sls_quantity END) AS price FROM crm_sales_details)
SELECT regexp_replace(sls_ord_num, '^\s+|\s+$', '', 'g') AS sls_ord_num, regexp_replace(sls_prd_key, '^\s+|\s+$', '', 'g') AS sls_prd_key, sls_cust_id,
       coalesce(CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END, CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) - 1) AS sls_order_dt,
       CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_ship_dt,
       CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN sls_quantity * price ELSE sls_sales END AS sls_sales,
       sls_quantity, price AS sls_price
FROM p
