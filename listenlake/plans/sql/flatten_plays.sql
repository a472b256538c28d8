-- The eight archive columns of every enriched play record, filtering nothing.
WITH r AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'listening_events_enriched'
), d AS (
  SELECT partition, "offset",
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
)
SELECT partition, "offset",
       json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.track_id') AS track_id,
       json_extract_string(j, '$.artist_id') AS artist_id,
       CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'),
                                '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN CAST(try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS TIMESTAMP) END AS ts,
       CASE WHEN json_type(j, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.duration_ms') AS BIGINT) END AS duration_ms,
       json_extract_string(j, '$.metadata.title') AS title,
       json_extract_string(j, '$.metadata.artist_name') AS artist_name,
       json_extract_string(j, '$.metadata.release_date') AS release_date
FROM d
