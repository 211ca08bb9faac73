-- Figures per searched name from the newest search payload of each name.
WITH s AS (
  SELECT msg_key, CASE WHEN json_valid(decode(value)) THEN decode(value) END AS v, received_at, msg_id
  FROM landed_messages WHERE source = 'people_search' AND msg_key IS NOT NULL),
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY msg_key ORDER BY received_at DESC, msg_id DESC) AS rn FROM s) WHERE rn = 1),
a AS (SELECT msg_key, CAST(v AS JSON[]) AS people FROM l WHERE v IS NOT NULL AND json_type(v) = 'ARRAY'),
p AS (SELECT msg_key AS name, unnest(people) AS person, generate_subscripts(people, 1) AS pos FROM a),
d AS (
  SELECT name, pos, json_extract_string(person, '$.name') AS full_name, json_extract_string(person, '$.title') AS title,
         coalesce(nullif(regexp_extract(json_extract_string(person, '$.info.born'), '\d{1,2} \w+ \d{4}'), ''),
                  nullif(regexp_extract(json_extract_string(person, '$.info.born'), '\w+ \d{1,2}, \d{4}'), '')) AS dob,
         coalesce(nullif(regexp_extract(json_extract_string(person, '$.info.died'), '\d{1,2} \w+ \d{4}'), ''),
                  nullif(regexp_extract(json_extract_string(person, '$.info.died'), '\w+ \d{1,2}, \d{4}'), '')) AS dod,
         json_extract_string(person, '$.info.nationality') AS nationality
  FROM p),
k AS (SELECT * FROM d WHERE contains(lower(full_name), name) AND dob IS NOT NULL AND dod IS NOT NULL),
f AS (SELECT *, row_number() OVER (PARTITION BY name, full_name ORDER BY pos) AS rn FROM k)
SELECT name, full_name, title, dob, dod, nationality, 'filled' AS status FROM f WHERE rn = 1
