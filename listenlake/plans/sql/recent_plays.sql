-- The 20 newest raw play messages per listener by offset, whole.
WITH r AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'listening_events'
), d AS (
  SELECT partition, "offset", txt,
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
), p AS (
  SELECT json_extract_string(j, '$.user_id') AS user_id, partition, "offset",
         json_extract_string(j, '$.track_id') AS track_id, json_extract_string(j, '$.metadata.title') AS title,
         txt AS message
  FROM d WHERE json_extract_string(j, '$.user_id') IS NOT NULL
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, "offset", track_id, title, message FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC, partition DESC) AS rank FROM p)
WHERE rank <= 20
