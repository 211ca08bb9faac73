-- All-time top ten names per sex with shared ranks.
WITH t AS (SELECT sex, name, sum(occurences) AS total_births FROM names_by_year GROUP BY sex, name),
r AS (SELECT *, row_number() OVER (PARTITION BY sex ORDER BY total_births DESC, name) AS pos,
             rank() OVER (PARTITION BY sex ORDER BY total_births DESC) AS rnk FROM t)
SELECT sex, name, total_births, CAST(rnk AS INTEGER) AS rank FROM r WHERE pos <= 10
