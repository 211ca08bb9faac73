-- Most frequent names seen in more than 140 distinct years.
SELECT name, sum(occurences) AS baby_num FROM names_by_year GROUP BY name
HAVING count(DISTINCT year) > 140 ORDER BY baby_num DESC, name LIMIT 10
