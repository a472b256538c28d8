-- Each listener's ten most played tracks among distinct enriched messages.
WITH m AS (
  SELECT DISTINCT key, value FROM topic_records
  WHERE topic = 'listening_events_enriched' AND value IS NOT NULL
), j AS (
  SELECT CASE WHEN regexp_matches(try(decode(value)), '^\s*\{') AND json_valid(try(decode(value)))
              AND json_type(try(decode(value))) = 'OBJECT' THEN try(decode(value)) END AS j FROM m
), p AS (
  SELECT json_extract_string(j, '$.user_id') AS user_id, json_extract_string(j, '$.track_id') AS track_id,
         CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'),
                                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
              THEN CAST(try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) AS TIMESTAMP) END AS ts
  FROM j
), c AS (
  SELECT user_id, track_id, count(*) AS plays, max(ts) AS last_played FROM p
  WHERE user_id IS NOT NULL AND track_id IS NOT NULL GROUP BY user_id, track_id
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, track_id, plays, last_played FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, track_id COLLATE "binary") AS rank FROM c)
WHERE rank <= 10
