-- Non-empty recommendations numbered per listener by offset, all delivered.
WITH r AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'song_recommendations'
), d AS (
  SELECT partition, "offset",
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
), n AS (
  SELECT partition, "offset", json_extract_string(j, '$.user_id') AS user_id,
         json_extract_string(j, '$.recommendations') AS recommendations,
         json_extract_string(j, '$.timestamp') AS timestamp
  FROM d WHERE length(json_extract_string(j, '$.recommendations')) > 0
)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY "offset", partition) AS position,
       "offset", recommendations, timestamp
FROM n
