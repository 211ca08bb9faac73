-- Ten names per sex with the largest rise in births from 2015-2019 to 2020-2024.
WITH t AS (
  SELECT sex, name,
         coalesce(sum(occurences) FILTER (WHERE year BETWEEN 2015 AND 2019), 0) AS earlier_births,
         coalesce(sum(occurences) FILTER (WHERE year BETWEEN 2020 AND 2024), 0) AS later_births
  FROM names_by_year WHERE year BETWEEN 2015 AND 2024 GROUP BY sex, name),
r AS (SELECT *, later_births - earlier_births AS rise,
             row_number() OVER (PARTITION BY sex ORDER BY later_births - earlier_births DESC, name) AS pos FROM t)
SELECT sex, name, earlier_births, later_births, rise FROM r WHERE pos <= 10
