-- Cleaned ERP locations.
WITH t AS (SELECT nullif(regexp_replace(cid, '^\s+|\s+$', '', 'g'), '') AS cid, nullif(regexp_replace(cntry, '^\s+|\s+$', '', 'g'), '') AS cntry FROM erp_loc_a101)
SELECT replace(cid, '-', '') AS cid,
       CASE WHEN cntry IS NULL THEN 'N/A' WHEN cntry = 'DE' THEN 'Germany' WHEN cntry IN ('US', 'USA') THEN 'United States' ELSE cntry END AS cntry
FROM t
