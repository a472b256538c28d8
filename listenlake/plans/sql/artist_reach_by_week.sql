-- Distinct listeners and plays per primary artist and New York week, over distinct messages.
WITH m AS (
  SELECT DISTINCT key, value FROM topic_records
  WHERE topic = 'listening_events_enriched' AND value IS NOT NULL
), j AS (
  SELECT CASE WHEN regexp_matches(try(decode(value)), '^\s*\{') AND json_valid(try(decode(value)))
              AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS j FROM m
), p AS (
  SELECT json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.artist_id') AS artist_id,
         json_extract_string(j, '$.metadata.artist_name') AS artist_name,
         CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'),
                                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
              THEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS ts
  FROM j
)
SELECT CAST(date_trunc('week', CAST(ts AT TIME ZONE 'America/New_York' AS DATE)) AS DATE) AS week_start, artist_id,
       max(artist_name) AS artist_name, count(DISTINCT user_id) AS listeners, count(*) AS plays
FROM p WHERE user_id IS NOT NULL AND ts IS NOT NULL AND artist_id IS NOT NULL
GROUP BY 1, 2
