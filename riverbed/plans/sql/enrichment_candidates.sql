-- The 1,001 most frequent names with lookup keys.
SELECT name, sum(occurences) AS total_births, lower(regexp_replace(name, '^\s+|\s+$', '', 'g')) AS lookup_key
FROM names_by_year GROUP BY name ORDER BY total_births DESC, name LIMIT 1001
