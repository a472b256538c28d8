-- Recommendation records whose text is present and not empty (white space kept).
WITH r AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'song_recommendations'
), d AS (
  SELECT partition, "offset",
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
)
SELECT partition, "offset", json_extract_string(j, '$.user_id') AS user_id,
       json_extract_string(j, '$.recommendations') AS recommendations,
       json_extract_string(j, '$.timestamp') AS timestamp
FROM d
WHERE json_extract_string(j, '$.recommendations') IS NOT NULL AND length(json_extract_string(j, '$.recommendations')) > 0
