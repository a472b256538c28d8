-- Play time of each history entry: first non-empty time field, or the poll time.
WITH e AS (SELECT DISTINCT ON (poll_id, pos) * FROM listen_history),
c AS (
  SELECT poll_id, pos, user_id, polled_at,
         CASE WHEN time <> '' THEN 'time' WHEN videoAddedTime <> '' THEN 'videoAddedTime'
              WHEN timestamp <> '' THEN 'timestamp' END AS field,
         CASE WHEN time <> '' THEN time WHEN videoAddedTime <> '' THEN videoAddedTime
              WHEN timestamp <> '' THEN timestamp END AS raw
  FROM e
), p AS (
  SELECT *, CASE WHEN regexp_matches(raw, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                 THEN CAST(try_cast(raw AS TIMESTAMPTZ) AS TIMESTAMP) END AS parsed
  FROM c
)
SELECT poll_id, pos, user_id, coalesce(parsed, polled_at) AS ts, field IS NULL AS ts_imputed,
       coalesce(field, 'polled_at') AS source
FROM p WHERE field IS NULL OR parsed IS NOT NULL
