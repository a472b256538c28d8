-- History entries whose chosen time text is not an ISO date-time.
WITH e AS (SELECT DISTINCT ON (poll_id, pos) * FROM listen_history),
c AS (
  SELECT poll_id, pos, user_id,
         CASE WHEN time <> '' THEN 'time' WHEN videoAddedTime <> '' THEN 'videoAddedTime'
              WHEN timestamp <> '' THEN 'timestamp' END AS field,
         CASE WHEN time <> '' THEN time WHEN videoAddedTime <> '' THEN videoAddedTime
              WHEN timestamp <> '' THEN timestamp END AS raw_time
  FROM e
)
SELECT poll_id, pos, user_id, field, raw_time FROM c
WHERE field IS NOT NULL
  AND (NOT regexp_matches(raw_time, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
       OR try_cast(raw_time AS TIMESTAMPTZ) IS NULL)
