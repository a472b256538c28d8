-- Plays and listening time per listener and New York calendar day, over distinct messages.
WITH m AS (
  SELECT DISTINCT key, value FROM topic_records
  WHERE topic = 'listening_events_enriched' AND value IS NOT NULL
), j AS (
  SELECT CASE WHEN regexp_matches(try(decode(value)), '^\s*\{') AND json_valid(try(decode(value)))
              AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS j FROM m
), p AS (
  SELECT json_extract_string(j, '$.user_id') AS user_id,
         CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'),
                                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
              THEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS ts,
         CASE WHEN json_type(j, '$.duration_ms') IN ('BIGINT', 'UBIGINT') THEN CAST(json_extract(j, '$.duration_ms') AS BIGINT) END AS duration_ms
  FROM j
)
SELECT user_id, CAST(ts AT TIME ZONE 'America/New_York' AS DATE) AS day, count(*) AS plays,
       CAST(coalesce(sum(duration_ms), 0) AS BIGINT) AS listened_ms,
       count(*) FILTER (WHERE duration_ms IS NULL) AS unknown_duration
FROM p WHERE user_id IS NOT NULL AND ts IS NOT NULL
GROUP BY 1, 2
