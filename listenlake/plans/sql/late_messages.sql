-- Play messages appended more than an hour after their event time, per topic and listener.
WITH r AS (
  SELECT topic, partition, "offset", timestamp AS appended_at, try(decode(value)) AS txt FROM topic_records
  WHERE topic IN ('listening_events', 'listening_events_enriched')
), d AS (
  SELECT topic, appended_at,
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
), t AS (
  SELECT topic, json_extract_string(j, '$.user_id') AS user_id, appended_at,
         CASE WHEN regexp_matches(json_extract_string(j, '$.timestamp'),
                                  '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
              THEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS ts
  FROM d
), l AS (
  SELECT topic, user_id,
         CAST(floor((epoch_us(CAST(appended_at AS TIMESTAMPTZ)) - epoch_us(ts)) / 1000000.0) AS BIGINT) AS lag
  FROM t WHERE ts IS NOT NULL
)
SELECT topic, user_id, count(*) FILTER (WHERE lag > 3600) AS late, max(lag) FILTER (WHERE lag > 3600) AS max_lag_seconds,
       count(*) AS total
FROM l GROUP BY topic, user_id HAVING count(*) FILTER (WHERE lag > 3600) > 0
