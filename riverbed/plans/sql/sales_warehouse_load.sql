-- Rows and null cells of each cleaned warehouse table.
WITH t0 AS (WITH t AS (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, regexp_replace(cat, '^\s+|\s+$', '', 'g') AS cat, regexp_replace(subcat, '^\s+|\s+$', '', 'g') AS subcat, regexp_replace(maintenance, '^\s+|\s+$', '', 'g') AS maintenance FROM erp_px_cat_g1v2
           UNION ALL SELECT 'CO_PE', 'Components', 'Wheels', 'No')
SELECT id, cat, subcat, CASE maintenance WHEN 'Yes' THEN true WHEN 'No' THEN false END AS maintenance FROM t),
t1 AS (WITH t AS (SELECT nullif(regexp_replace(cid, '^\s+|\s+$', '', 'g'), '') AS cid, bdate, nullif(regexp_replace(gen, '^\s+|\s+$', '', 'g'), '') AS gen FROM erp_cust_az12)
SELECT regexp_replace(cid, '^NAS', '') AS cid, bdate,
       CASE WHEN gen IS NULL THEN 'N/A' WHEN gen = 'F' THEN 'Female' WHEN gen = 'M' THEN 'Male' ELSE gen END AS gen
FROM t),
t2 AS (WITH t AS (SELECT nullif(regexp_replace(cid, '^\s+|\s+$', '', 'g'), '') AS cid, nullif(regexp_replace(cntry, '^\s+|\s+$', '', 'g'), '') AS cntry FROM erp_loc_a101)
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL THEN 'N/A' WHEN cntry = 'DE' THEN 'Germany' WHEN cntry IN ('US', 'USA') THEN 'United States' ELSE cntry END AS cntry
FROM t),
t3 AS (WITH t AS (SELECT prd_id, nullif(regexp_replace(prd_key, '^\s+|\s+$', '', 'g'), '') AS prd_key, nullif(regexp_replace(prd_nm, '^\s+|\s+$', '', 'g'), '') AS prd_nm, prd_cost,
         nullif(regexp_replace(prd_line, '^\s+|\s+$', '', 'g'), '') AS prd_line, prd_start_dt, prd_end_dt FROM crm_prd_info),
o AS (SELECT *, lead(prd_start_dt) OVER (ORDER BY prd_id) AS nx, lag(prd_start_dt) OVER (ORDER BY prd_id) AS pv FROM t)
SELECT prd_id, prd_key, prd_nm, coalesce(prd_cost, 0.0) AS prd_cost,
       CASE WHEN prd_line IS NULL THEN 'N/A' WHEN prd_line = 'M' THEN 'Mountain' WHEN prd_line = 'R' THEN 'Road'
            WHEN prd_line = 'S' THEN 'Other sales' WHEN prd_line = 'T' THEN 'Touring' ELSE prd_line END AS prd_line,
       prd_start_dt, coalesce(prd_end_dt, nx, pv) AS prd_end_dt,
       CASE WHEN regexp_matches(prd_key, '(\w+-\w+)-(.*)') THEN replace(regexp_extract(prd_key, '(\w+-\w+)-(.*)', 1), '-', '_') END AS prd_cat_id,
       CASE WHEN regexp_matches(prd_key, '(\w+-\w+)-(.*)') THEN regexp_extract(prd_key, '(\w+-\w+)-(.*)', 2) END AS prd_sub_key
FROM o),
t4 AS (WITH t AS (SELECT cst_id, nullif(regexp_replace(cst_key, '^\s+|\s+$', '', 'g'), '') AS cst_key, nullif(regexp_replace(cst_firstname, '^\s+|\s+$', '', 'g'), '') AS cst_firstname,
         nullif(regexp_replace(cst_lastname, '^\s+|\s+$', '', 'g'), '') AS cst_lastname, nullif(regexp_replace(cst_marital_status, '^\s+|\s+$', '', 'g'), '') AS cst_marital_status,
         nullif(regexp_replace(cst_gndr, '^\s+|\s+$', '', 'g'), '') AS cst_gndr, cst_create_date FROM crm_cust_info),
v AS (SELECT * FROM t WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL),
m AS (SELECT cst_id, max(cst_create_date) AS mx FROM v GROUP BY cst_id)
SELECT v.cst_id, v.cst_key, v.cst_firstname, v.cst_lastname,
       CASE v.cst_marital_status WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE v.cst_marital_status END AS cst_marital_status,
       CASE WHEN v.cst_gndr IS NULL THEN 'N/A' WHEN v.cst_gndr = 'F' THEN 'Female' WHEN v.cst_gndr = 'M' THEN 'Male' ELSE v.cst_gndr END AS cst_gndr,
       v.cst_create_date
FROM v JOIN m ON v.cst_id = m.cst_id AND v.cst_create_date = m.mx),
t5 AS (WITH p AS (SELECT *, coalesce(abs(sls_price), CASE WHEN sls_quantity = 0 THEN NULL ELSE sls_sales / sls_quantity END) AS price FROM crm_sales_details)
SELECT regexp_replace(sls_ord_num, '^\s+|\s+$', '', 'g') AS sls_ord_num, regexp_replace(sls_prd_key, '^\s+|\s+$', '', 'g') AS sls_prd_key, sls_cust_id,
       coalesce(CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END, CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) - 1) AS sls_order_dt,
       CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_ship_dt,
       CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN sls_quantity * price ELSE sls_sales END AS sls_sales,
       sls_quantity, price AS sls_price
FROM p)
SELECT 'product_categories' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE id IS NULL) + count(*) FILTER (WHERE cat IS NULL) + count(*) FILTER (WHERE subcat IS NULL) + count(*) FILTER (WHERE maintenance IS NULL) AS null_cells FROM t0
UNION ALL SELECT 'customer_info' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE cid IS NULL) + count(*) FILTER (WHERE bdate IS NULL) + count(*) FILTER (WHERE gen IS NULL) AS null_cells FROM t1
UNION ALL SELECT 'customer_location' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE cid IS NULL) + count(*) FILTER (WHERE cntry IS NULL) AS null_cells FROM t2
UNION ALL SELECT 'product_info' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE prd_id IS NULL) + count(*) FILTER (WHERE prd_key IS NULL) + count(*) FILTER (WHERE prd_nm IS NULL) + count(*) FILTER (WHERE prd_cost IS NULL) + count(*) FILTER (WHERE prd_line IS NULL) + count(*) FILTER (WHERE prd_start_dt IS NULL) + count(*) FILTER (WHERE prd_end_dt IS NULL) + count(*) FILTER (WHERE prd_cat_id IS NULL) + count(*) FILTER (WHERE prd_sub_key IS NULL) AS null_cells FROM t3
UNION ALL SELECT 'customer_order_info' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE cst_id IS NULL) + count(*) FILTER (WHERE cst_key IS NULL) + count(*) FILTER (WHERE cst_firstname IS NULL) + count(*) FILTER (WHERE cst_lastname IS NULL) + count(*) FILTER (WHERE cst_marital_status IS NULL) + count(*) FILTER (WHERE cst_gndr IS NULL) + count(*) FILTER (WHERE cst_create_date IS NULL) AS null_cells FROM t4
UNION ALL SELECT 'sales_details' AS table_name, count(*) AS row_count, count(*) FILTER (WHERE sls_ord_num IS NULL) + count(*) FILTER (WHERE sls_prd_key IS NULL) + count(*) FILTER (WHERE sls_cust_id IS NULL) + count(*) FILTER (WHERE sls_order_dt IS NULL) + count(*) FILTER (WHERE sls_ship_dt IS NULL) + count(*) FILTER (WHERE sls_due_dt IS NULL) + count(*) FILTER (WHERE sls_sales IS NULL) + count(*) FILTER (WHERE sls_quantity IS NULL) + count(*) FILTER (WHERE sls_price IS NULL) AS null_cells FROM t5
