-- Products per cost band.
{star_schema}
SELECT CASE WHEN cost < 100 THEN 'Below 100' WHEN cost BETWEEN 100 AND 500 THEN '100-500' ELSE '500-1000' END AS band,
       count(*) AS product_count FROM dp GROUP BY 1
