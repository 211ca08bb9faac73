-- Year coverage and the 2020-2024 summary.
SELECT count(DISTINCT year) AS year_count,
       min(year) FILTER (WHERE year BETWEEN 2020 AND 2024) AS first_year,
       max(year) FILTER (WHERE year BETWEEN 2020 AND 2024) AS last_year,
       count(DISTINCT name) FILTER (WHERE year BETWEEN 2020 AND 2024) AS distinct_names,
       sum(occurences) FILTER (WHERE year BETWEEN 2020 AND 2024) AS total_births
FROM names_by_year
