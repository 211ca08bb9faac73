WITH cu AS (WITH t AS (SELECT cst_id, nullif(regexp_replace(cst_key, '^\s+|\s+$', '', 'g'), '') AS cst_key, nullif(regexp_replace(cst_firstname, '^\s+|\s+$', '', 'g'), '') AS cst_firstname,
         nullif(regexp_replace(cst_lastname, '^\s+|\s+$', '', 'g'), '') AS cst_lastname, nullif(regexp_replace(cst_marital_status, '^\s+|\s+$', '', 'g'), '') AS cst_marital_status,
         nullif(regexp_replace(cst_gndr, '^\s+|\s+$', '', 'g'), '') AS cst_gndr, cst_create_date FROM crm_cust_info),
v AS (SELECT * FROM t WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL),
m AS (SELECT cst_id, max(cst_create_date) AS mx FROM v GROUP BY cst_id)
SELECT v.cst_id, v.cst_key, v.cst_firstname, v.cst_lastname,
       CASE v.cst_marital_status WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE v.cst_marital_status END AS cst_marital_status,
       CASE WHEN v.cst_gndr IS NULL THEN 'N/A' WHEN v.cst_gndr = 'F' THEN 'Female' WHEN v.cst_gndr = 'M' THEN 'Male' ELSE v.cst_gndr END AS cst_gndr,
       v.cst_create_date
FROM v JOIN m ON v.cst_id = m.cst_id AND v.cst_create_date = m.mx),
pr AS (WITH t AS (SELECT prd_id, nullif(regexp_replace(prd_key, '^\s+|\s+$', '', 'g'), '') AS prd_key, nullif(regexp_replace(prd_nm, '^\s+|\s+$', '', 'g'), '') AS prd_nm, prd_cost,
         nullif(regexp_replace(prd_line, '^\s+|\s+$', '', 'g'), '') AS prd_line, prd_start_dt, prd_end_dt FROM crm_prd_info),
o AS (SELECT *, lead(prd_start_dt) OVER (ORDER BY prd_id) AS nx, lag(prd_start_dt) OVER (ORDER BY prd_id) AS pv FROM t)
SELECT prd_id, prd_key, prd_nm, coalesce(prd_cost, 0.0) AS prd_cost,
       CASE WHEN prd_line IS NULL THEN 'N/A' WHEN prd_line = 'M' THEN 'Mountain' WHEN prd_line = 'R' THEN 'Road'
            WHEN prd_line = 'S' THEN 'Other sales' WHEN prd_line = 'T' THEN 'Touring' ELSE prd_line END AS prd_line,
       prd_start_dt, coalesce(prd_end_dt, nx, pv) AS prd_end_dt,
       CASE WHEN regexp_matches(prd_key, '(\w+-\w+)-(.*)') THEN replace(regexp_extract(prd_key, '(\w+-\w+)-(.*)', 1), '-', '_') END AS prd_cat_id,
       CASE WHEN regexp_matches(prd_key, '(\w+-\w+)-(.*)') THEN regexp_extract(prd_key, '(\w+-\w+)-(.*)', 2) END AS prd_sub_key
FROM o),
li AS (WITH p AS (SELECT *, coalesce(abs(sls_price), CASE WHEN sls_quantity = 0 THEN NULL ELSE sls_sales / sls_quantity END) AS price FROM crm_sales_details)
SELECT regexp_replace(sls_ord_num, '^\s+|\s+$', '', 'g') AS sls_ord_num, regexp_replace(sls_prd_key, '^\s+|\s+$', '', 'g') AS sls_prd_key, sls_cust_id,
       coalesce(CASE WHEN length(CAST(sls_order_dt AS VARCHAR)) = 8 THEN CAST(try_strptime(CAST(sls_order_dt AS VARCHAR), '%Y%m%d') AS DATE) END, CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) - 1) AS sls_order_dt,
       CAST(strptime(CAST(sls_ship_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_ship_dt,
       CAST(strptime(CAST(sls_due_dt AS VARCHAR), '%Y%m%d') AS DATE) AS sls_due_dt,
       CASE WHEN sls_sales IS NULL OR sls_sales <= 0 THEN sls_quantity * price ELSE sls_sales END AS sls_sales,
       sls_quantity, price AS sls_price
FROM p),
ec AS (WITH t AS (SELECT nullif(regexp_replace(cid, '^\s+|\s+$', '', 'g'), '') AS cid, bdate, nullif(regexp_replace(gen, '^\s+|\s+$', '', 'g'), '') AS gen FROM erp_cust_az12)
SELECT regexp_replace(cid, '^NAS', '') AS cid, bdate,
       CASE WHEN gen IS NULL THEN 'N/A' WHEN gen = 'F' THEN 'Female' WHEN gen = 'M' THEN 'Male' ELSE gen END AS gen
FROM t),
lo AS (WITH t AS (SELECT nullif(regexp_replace(cid, '^\s+|\s+$', '', 'g'), '') AS cid, nullif(regexp_replace(cntry, '^\s+|\s+$', '', 'g'), '') AS cntry FROM erp_loc_a101)
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL THEN 'N/A' WHEN cntry = 'DE' THEN 'Germany' WHEN cntry IN ('US', 'USA') THEN 'United States' ELSE cntry END AS cntry
FROM t),
ca AS (WITH t AS (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, regexp_replace(cat, '^\s+|\s+$', '', 'g') AS cat, regexp_replace(subcat, '^\s+|\s+$', '', 'g') AS subcat, regexp_replace(maintenance, '^\s+|\s+$', '', 'g') AS maintenance FROM erp_px_cat_g1v2
           UNION ALL SELECT 'CO_PE', 'Components', 'Wheels', 'No')
SELECT id, cat, subcat, CASE maintenance WHEN 'Yes' THEN true WHEN 'No' THEN false END AS maintenance FROM t),
crows AS (
  SELECT cu.cst_id AS customer_id, cu.cst_key AS customer_number, cu.cst_firstname AS first_name,
         cu.cst_lastname AS last_name, lo.cntry AS country, cu.cst_marital_status AS marital_status,
         CASE WHEN cu.cst_gndr <> 'N/A' THEN cu.cst_gndr ELSE coalesce(ec.gen, 'N/A') END AS gender,
         ec.bdate AS birth_date, cu.cst_create_date AS create_date
  FROM cu JOIN lo ON lo.cid = cu.cst_key JOIN ec ON ec.cid = cu.cst_key),
dc AS (SELECT row_number() OVER (ORDER BY customer_id, customer_number, first_name, last_name, country, marital_status,
                                  gender, birth_date, create_date) AS customer_key, * FROM crows),
prows AS (
  SELECT pr.prd_id AS product_id, pr.prd_sub_key AS product_number, pr.prd_nm AS product_name,
         pr.prd_cat_id AS category_id, ca.cat AS category, ca.subcat AS subcategory, ca.maintenance,
         pr.prd_cost AS cost, pr.prd_line AS product_line, pr.prd_start_dt AS start_date, pr.prd_key
  FROM pr JOIN ca ON pr.prd_cat_id = ca.id),
dp AS (SELECT row_number() OVER (ORDER BY prd_key, start_date, product_id, product_number, product_name, category_id,
                                  category, subcategory, maintenance, cost, product_line) AS product_key,
              product_id, product_number, product_name, category_id, category, subcategory, maintenance, cost,
              product_line, start_date FROM prows),
fa AS (
  SELECT li.sls_ord_num AS order_number, dp.product_key, dc.customer_key, li.sls_order_dt AS order_date,
         li.sls_ship_dt AS shipping_date, li.sls_due_dt AS due_date, li.sls_sales AS sales_amount,
         li.sls_quantity AS quantity, li.sls_price AS price
  FROM li JOIN dp ON li.sls_prd_key = dp.product_number JOIN dc ON li.sls_cust_id = dc.customer_id),
fp AS (SELECT fa.*, dp.product_name, dp.category, dp.subcategory, dp.cost AS product_cost FROM fa JOIN dp USING (product_key))
