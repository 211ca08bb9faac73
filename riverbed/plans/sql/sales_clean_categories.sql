-- Cleaned ERP categories with the extra CO_PE row.
WITH t AS (SELECT regexp_replace(id, '^\s+|\s+$', '', 'g') AS id, regexp_replace(cat, '^\s+|\s+$', '', 'g') AS cat, regexp_replace(subcat, '^\s+|\s+$', '', 'g') AS subcat, regexp_replace(maintenance, '^\s+|\s+$', '', 'g') AS maintenance FROM erp_px_cat_g1v2
           UNION ALL SELECT 'CO_PE', 'Components', 'Wheels', 'No')
SELECT id, cat, subcat, CASE maintenance WHEN 'Yes' THEN true WHEN 'No' THEN false END AS maintenance FROM t
