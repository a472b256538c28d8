-- Typed play fields of every enriched play record; undecodable values give nulls.
WITH r AS (
  SELECT partition, "offset", key, try(decode(value)) AS txt FROM topic_records WHERE topic = 'listening_events_enriched'
), d AS (
  SELECT partition, "offset", key,
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
)
SELECT partition, "offset", try(decode(key)) AS key,
       json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.track_id') AS track_id,
       json_extract_string(j, '$.artist_id') AS artist_id, json_extract_string(j, '$.timestamp') AS timestamp,
       CASE WHEN json_type(j, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.duration_ms') AS BIGINT) END AS duration_ms,
       json_extract_string(j, '$.metadata.title') AS title,
       json_extract_string(j, '$.metadata.album.name') AS album_name,
       json_extract_string(j, '$.metadata.album.id') AS album_id,
       json_extract_string(j, '$.metadata.artist_name') AS artist_name,
       json_extract_string(j, '$.metadata.release_date') AS release_date
FROM d
