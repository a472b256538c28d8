-- Newest non-empty recommendation per listener, or the placeholder.
WITH r AS (
  SELECT topic, partition, "offset", try(decode(value)) AS txt FROM topic_records
  WHERE topic IN ('listening_events', 'song_recommendations')
), d AS (
  SELECT topic, partition, "offset",
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
), u AS (
  SELECT DISTINCT json_extract_string(j, '$.user_id') AS user_id FROM d
  WHERE json_extract_string(j, '$.user_id') IS NOT NULL
), recs AS (
  SELECT json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.recommendations') AS text,
         row_number() OVER (PARTITION BY json_extract_string(j, '$.user_id') ORDER BY "offset" DESC, partition DESC) AS k
  FROM d WHERE topic = 'song_recommendations' AND length(json_extract_string(j, '$.recommendations')) > 0
)
SELECT u.user_id, coalesce(recs.text, 'No recommendations yet.') AS text, recs.text IS NOT NULL AS has_recommendation
FROM u LEFT JOIN recs ON recs.user_id = u.user_id AND recs.k = 1
