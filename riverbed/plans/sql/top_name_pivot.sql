-- Top girl and boy name per year; ties go to the greatest name.
WITH m AS (SELECT year, sex, max(occurences) AS mx FROM names_by_year GROUP BY year, sex),
w AS (SELECT n.year, n.sex, max(n.name) AS name FROM names_by_year n JOIN m ON n.year = m.year AND n.sex = m.sex AND n.occurences = m.mx GROUP BY n.year, n.sex)
SELECT y.year, (SELECT name FROM w WHERE w.year = y.year AND sex = 'F') AS most_popular_girl_name,
       (SELECT name FROM w WHERE w.year = y.year AND sex = 'M') AS most_popular_boy_name
FROM (SELECT DISTINCT year FROM names_by_year) y
