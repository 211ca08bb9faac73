-- Cleaned CRM products: costs, line codes, neighbour end dates, key split.
WITH t AS (SELECT prd_id, nullif(regexp_replace(prd_key, '^\s+|\s+$', '', 'g'), '') AS prd_key, nullif(regexp_replace(prd_nm, '^\s+|\s+$', '', 'g'), '') AS prd_nm, prd_cost,
         nullif(regexp_replace(prd_line, '^\s+|\s+$', '', 'g'), '') AS prd_line, prd_start_dt, prd_end_dt FROM crm_prd_info),
o AS (SELECT *, lead(prd_start_dt) OVER (ORDER BY prd_id) AS nx, lag(prd_start_dt) OVER (ORDER BY prd_id) AS pv FROM t)
SELECT prd_id, prd_key, prd_nm, coalesce(prd_cost, 0.0) AS prd_cost,
       CASE WHEN prd_line IS NULL THEN 'N/A' WHEN prd_line = 'M' THEN 'Mountain' WHEN prd_line = 'R' THEN 'Road'
            WHEN prd_line = 'S' THEN 'Other sales' WHEN prd_line = 'T' THEN 'Touring' ELSE prd_line END AS prd_line,
       prd_start_dt, coalesce(prd_end_dt, nx, pv) AS prd_end_dt,
       CASE WHEN regexp_matches(prd_key, '(\w+-\w+)-(.*)') THEN replace(regexp_extract(prd_key, '(\w+-\w+)-(.*)', 1), '-', '_') END AS prd_cat_id,
       CASE WHEN regexp_matches(prd_key, '(\w+-\w+)-(.*)') THEN regexp_extract(prd_key, '(\w+-\w+)-(.*)', 2) END AS prd_sub_key
FROM o
