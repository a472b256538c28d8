-- Distinct enriched play messages (exact key and value bytes) with first copy and copy count.
WITH m AS (
  SELECT key, value, min(struct_pack(o := "offset", p := partition)) AS first, count(*) AS copies
  FROM topic_records WHERE topic = 'listening_events_enriched' AND value IS NOT NULL
  GROUP BY key, value
), d AS (
  SELECT first.p AS partition, first.o AS "offset", copies, try(decode(value)) AS txt FROM m
), j AS (
  SELECT partition, "offset", copies,
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM d
)
SELECT partition, "offset", copies,
       json_extract_string(j, '$.user_id') AS user_id,
       json_extract_string(j, '$.track_id') AS track_id,
       CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'),
                                '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
            THEN CAST(try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS TIMESTAMP) END AS ts,
       CASE WHEN json_type(j, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.duration_ms') AS BIGINT) END AS duration_ms,
       json_extract_string(j, '$.metadata.title') AS title,
       json_extract_string(j, '$.metadata.artist_name') AS artist_name,
       json_extract_string(j, '$.metadata.release_date') AS release_date
FROM j
