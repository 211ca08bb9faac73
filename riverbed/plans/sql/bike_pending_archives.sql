-- Archives still to load.
WITH a AS (SELECT * FROM (WITH k AS (
  SELECT unnest(regexp_extract_all(decode(value), '<Key>([^<]*)</Key>', 1)) AS archive_key
  FROM landed_messages WHERE source = 'trip_archive_listing')
SELECT archive_key,
       CAST(CASE WHEN regexp_matches(archive_key, '^\d{6}-') THEN substr(archive_key, 1, 4)
                 WHEN regexp_matches(archive_key, '^\d{4}-') THEN substr(archive_key, 1, 4) END AS INTEGER) AS year,
       CAST(CASE WHEN regexp_matches(archive_key, '^\d{6}-') THEN substr(archive_key, 5, 2) END AS INTEGER) AS month
FROM k WHERE archive_key LIKE '%.zip' AND archive_key NOT LIKE 'JC-%')),
p AS (SELECT DISTINCT year, month FROM bike_trips),
y AS (SELECT year, count(*) AS n FROM p GROUP BY year)
SELECT archive_key, year, month FROM a WHERE month IS NOT NULL AND (year, month) NOT IN (SELECT (year, month) FROM p)
UNION ALL
SELECT a.archive_key, a.year, a.month FROM a LEFT JOIN y ON a.year = y.year WHERE a.month IS NULL AND coalesce(y.n, 0) <> 12
