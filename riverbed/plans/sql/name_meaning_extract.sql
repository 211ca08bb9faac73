-- Text of the first div whose class list holds namedef: pieces between tags, each stripped, joined.
WITH p AS (
  SELECT msg_id, msg_key AS name,
         regexp_extract(decode(value), '(?s)<div[^>]*class\s*=\s*["''][^"'']*\bnamedef\b[^"'']*["''][^>]*>(.*?)</div>', 1) AS inner_html,
         regexp_matches(decode(value), '(?s)<div[^>]*class\s*=\s*["''][^"'']*\bnamedef\b[^"'']*["''][^>]*>') AS found
  FROM landed_messages WHERE source = 'name_meaning_page'),
t AS (
  SELECT msg_id, name,
         array_to_string(list_filter(list_transform(regexp_split_to_array(inner_html, '<[^>]*>'),
                                                    lambda x: regexp_replace(x, '^\s+|\s+$', '', 'g')), lambda x: x <> ''), '') AS raw
  FROM p WHERE found)
SELECT msg_id, name,
       replace(replace(replace(replace(replace(raw, '&quot;', '"'), '&#39;', ''''), '&lt;', '<'), '&gt;', '>'), '&amp;', '&') AS meaning
FROM t
