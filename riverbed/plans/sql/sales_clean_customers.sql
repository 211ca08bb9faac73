-- Cleaned CRM customers: latest rows per id, codes expanded.
WITH t AS (SELECT cst_id, nullif(regexp_replace(cst_key, '^\s+|\s+$', '', 'g'), '') AS cst_key, nullif(regexp_replace(cst_firstname, '^\s+|\s+$', '', 'g'), '') AS cst_firstname,
         nullif(regexp_replace(cst_lastname, '^\s+|\s+$', '', 'g'), '') AS cst_lastname, nullif(regexp_replace(cst_marital_status, '^\s+|\s+$', '', 'g'), '') AS cst_marital_status,
         nullif(regexp_replace(cst_gndr, '^\s+|\s+$', '', 'g'), '') AS cst_gndr, cst_create_date FROM crm_cust_info),
v AS (SELECT * FROM t WHERE cst_id IS NOT NULL AND cst_create_date IS NOT NULL),
m AS (SELECT cst_id, max(cst_create_date) AS mx FROM v GROUP BY cst_id)
SELECT v.cst_id, v.cst_key, v.cst_firstname, v.cst_lastname,
       CASE v.cst_marital_status WHEN 'M' THEN 'Married' WHEN 'S' THEN 'Single' ELSE v.cst_marital_status END AS cst_marital_status,
       CASE WHEN v.cst_gndr IS NULL THEN 'N/A' WHEN v.cst_gndr = 'F' THEN 'Female' WHEN v.cst_gndr = 'M' THEN 'Male' ELSE v.cst_gndr END AS cst_gndr,
       v.cst_create_date
FROM v JOIN m ON v.cst_id = m.cst_id AND v.cst_create_date = m.mx
