-- Play time of each timed entry as New York local ISO text with the offset in force.
WITH e AS (SELECT DISTINCT ON (poll_id, pos) * FROM listen_history),
c AS (
  SELECT poll_id, pos, polled_at,
         CASE WHEN time <> '' THEN time WHEN videoAddedTime <> '' THEN videoAddedTime
              WHEN timestamp <> '' THEN timestamp END AS raw
  FROM e
), p AS (
  SELECT *, CASE WHEN regexp_matches(raw, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                 THEN try_cast(raw AS TIMESTAMPTZ) END AS parsed
  FROM c
), t AS (
  SELECT poll_id, pos, CASE WHEN raw IS NULL THEN CAST(polled_at AS TIMESTAMPTZ) ELSE parsed END AS ts
  FROM p WHERE raw IS NULL OR parsed IS NOT NULL
), l AS (
  SELECT poll_id, pos, ts, ts AT TIME ZONE 'America/New_York' AS local,
         CAST(epoch_us(ts AT TIME ZONE 'America/New_York') - epoch_us(ts) AS BIGINT) // 1000000 AS off_s,
         epoch_us(ts) % 1000000 AS micros
  FROM t
)
SELECT poll_id, pos, CAST(ts AS TIMESTAMP) AS ts,
       strftime(local, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN micros = 0 THEN '' ELSE '.' || lpad(CAST(micros AS VARCHAR), 6, '0') END
       || CASE WHEN off_s < 0 THEN '-' ELSE '+' END
       || lpad(CAST(abs(off_s) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((abs(off_s) % 3600) // 60 AS VARCHAR), 2, '0')
       AS local_time
FROM l
