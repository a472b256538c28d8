-- Timed head entries strictly newer than the account's saved cursor (or all, with none).
WITH e AS (SELECT DISTINCT ON (poll_id, pos) * FROM listen_history WHERE pos < 50),
c AS (
  SELECT poll_id, pos, user_id, polled_at,
         CASE WHEN time <> '' THEN time WHEN videoAddedTime <> '' THEN videoAddedTime
              WHEN timestamp <> '' THEN timestamp END AS raw
  FROM e
), p AS (
  SELECT *, CASE WHEN regexp_matches(raw, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                 THEN CAST(try_cast(raw AS TIMESTAMPTZ) AS TIMESTAMP) END AS parsed
  FROM c
), t AS (
  SELECT poll_id, pos, user_id, coalesce(parsed, polled_at) AS ts FROM p WHERE raw IS NULL OR parsed IS NOT NULL
)
SELECT t.poll_id, t.pos, t.user_id, t.ts, k.last_ts AS cursor_ts
FROM t LEFT JOIN ingest_cursors k ON k.user_id = t.user_id
WHERE k.last_ts IS NULL OR t.ts > k.last_ts
