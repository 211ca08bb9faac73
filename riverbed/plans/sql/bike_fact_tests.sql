-- Declared tests on trip facts.
{bike_facts},
t AS (
  SELECT 'not_null' AS test, 'year' AS column_name, count(*) FILTER (WHERE year IS NULL) AS failures FROM fa
  UNION ALL SELECT 'not_null', 'month', count(*) FILTER (WHERE month IS NULL) FROM fa
  UNION ALL SELECT 'not_null', 'start_station_name', count(*) FILTER (WHERE start_station_name IS NULL) FROM fa
  UNION ALL SELECT 'accepted_values', 'member_casual', count(*) FILTER (WHERE member_casual NOT IN ('member', 'casual')) FROM fa
  UNION ALL SELECT 'accepted_values', 'rideable_type', count(*) FILTER (WHERE rideable_type NOT IN ('classic', 'electric')) FROM fa
  UNION ALL SELECT 'accepted_values', 'started_day', count(*) FILTER (WHERE started_day NOT BETWEEN 1 AND 31) FROM fa
  UNION ALL SELECT 'accepted_values', 'ended_day', count(*) FILTER (WHERE ended_day NOT BETWEEN 1 AND 31) FROM fa
  UNION ALL SELECT 'accepted_values', 'started_month', NULL
  UNION ALL SELECT 'accepted_values', 'ended_month', NULL
  UNION ALL SELECT 'accepted_values', 'weekday', count(*) FILTER (WHERE weekday NOT IN ('monday', 'tuesday', 'wednesday', 'thursday', 'friday', 'saturday', 'sunday')) FROM fa)
SELECT test, column_name, CAST(failures AS BIGINT) AS failures,
       CASE WHEN failures IS NULL THEN 'error' WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM t
