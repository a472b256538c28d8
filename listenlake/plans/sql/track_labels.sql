-- Label and display text of each decodable enriched play with a user.
WITH r AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'listening_events_enriched'
), d AS (
  SELECT partition, "offset",
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
)
SELECT partition, "offset", json_extract_string(j, '$.user_id') AS user_id,
       coalesce(json_extract_string(j, '$.metadata.title'), 'None') || ' by ' || coalesce(json_extract_string(j, '$.metadata.artist_name'), 'None') AS label,
       coalesce(json_extract_string(j, '$.metadata.title'), 'None') || ' — ' || coalesce(json_extract_string(j, '$.metadata.artist_name'), 'None') AS display
FROM d WHERE json_extract_string(j, '$.user_id') IS NOT NULL
