-- Top ten names per year and sex with unique ranks.
WITH t AS (SELECT year, sex, name, sum(occurences) AS total FROM names_by_year GROUP BY year, sex, name),
r AS (SELECT *, row_number() OVER (PARTITION BY year, sex ORDER BY total DESC, name) AS rank FROM t)
SELECT year, sex, CAST(rank AS INTEGER) AS rank, name, total FROM r WHERE rank <= 10
