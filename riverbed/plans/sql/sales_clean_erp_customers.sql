-- Cleaned ERP customers.
WITH t AS (SELECT nullif(regexp_replace(cid, '^\s+|\s+$', '', 'g'), '') AS cid, bdate, nullif(regexp_replace(gen, '^\s+|\s+$', '', 'g'), '') AS gen FROM erp_cust_az12)
SELECT regexp_replace(cid, '^NAS', '') AS cid, bdate,
       CASE WHEN gen IS NULL THEN 'N/A' WHEN gen = 'F' THEN 'Female' WHEN gen = 'M' THEN 'Male' ELSE gen END AS gen
FROM t
