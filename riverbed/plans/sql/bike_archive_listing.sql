-- Archive keys with periods.
WITH k AS (
  SELECT unnest(regexp_extract_all(decode(value), '<Key>([^<]*)</Key>', 1)) AS archive_key
  FROM landed_messages WHERE source = 'trip_archive_listing')
SELECT archive_key,
       CAST(CASE WHEN regexp_matches(archive_key, '^\d{6}-') THEN substr(archive_key, 1, 4)
                 WHEN regexp_matches(archive_key, '^\d{4}-') THEN substr(archive_key, 1, 4) END AS INTEGER) AS year,
       CAST(CASE WHEN regexp_matches(archive_key, '^\d{6}-') THEN substr(archive_key, 5, 2) END AS INTEGER) AS month
FROM k WHERE archive_key LIKE '%.zip' AND archive_key NOT LIKE 'JC-%'
