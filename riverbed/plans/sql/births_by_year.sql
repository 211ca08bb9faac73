-- Ten years with most births.
SELECT year, sum(occurences) AS total_births, sum(occurences) FILTER (WHERE sex = 'F') AS total_girl_births,
       sum(occurences) FILTER (WHERE sex = 'M') AS total_boy_births
FROM names_by_year GROUP BY year ORDER BY total_births DESC, year LIMIT 10
