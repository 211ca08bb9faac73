-- Years at the top per name and sex, ranks below five per sex.
WITH r AS (SELECT *, rank() OVER (PARTITION BY year, sex ORDER BY occurences DESC) AS rk FROM names_by_year),
c AS (SELECT name, sex, count(*) AS num_year FROM r WHERE rk = 1 GROUP BY name, sex),
k AS (SELECT *, rank() OVER (PARTITION BY sex ORDER BY num_year DESC) AS rk FROM c)
SELECT name, sex, num_year FROM k WHERE rk < 5
