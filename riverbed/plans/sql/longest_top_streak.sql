-- Winner islands numbered per sex, ranks below five over both sexes.
WITH r AS (SELECT *, rank() OVER (PARTITION BY year, sex ORDER BY occurences DESC) AS rk FROM names_by_year),
w AS (SELECT name, sex, year, year - row_number() OVER (PARTITION BY sex ORDER BY year, name) AS island FROM r WHERE rk = 1),
g AS (SELECT name, island, count(*) AS num_consecutive_years, max(sex) AS sex FROM w GROUP BY name, island),
k AS (SELECT *, rank() OVER (ORDER BY num_consecutive_years DESC) AS rk FROM g)
SELECT name, sex, num_consecutive_years FROM k WHERE rk < 5
