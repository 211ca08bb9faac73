-- Top ten names per sex over 2020-2024.
WITH t AS (SELECT sex, name, sum(occurences) AS total_births FROM names_by_year WHERE year BETWEEN 2020 AND 2024 GROUP BY sex, name),
r AS (SELECT *, row_number() OVER (PARTITION BY sex ORDER BY total_births DESC, name) AS pos FROM t)
SELECT sex, name, total_births FROM r WHERE pos <= 10
