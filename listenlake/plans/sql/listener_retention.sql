-- Listeners of each starting week who still play in later weeks, over distinct messages.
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
              THEN try_cast(json_extract_string(j, '$.timestamp') AS TIMESTAMPTZ) END AS ts
  FROM j
), w AS (
  SELECT user_id, ts, CAST(date_trunc('week', CAST(ts AT TIME ZONE 'America/New_York' AS DATE)) AS DATE) AS week
  FROM p WHERE user_id IS NOT NULL AND ts IS NOT NULL
), c AS (
  SELECT user_id, arg_min(week, ts) AS cohort_week FROM w GROUP BY user_id
), s AS (
  SELECT cohort_week, count(*) AS listeners FROM c GROUP BY 1
)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_since, any_value(listeners) AS listeners,
       count(DISTINCT user_id) AS active, count(DISTINCT user_id) / any_value(listeners) AS retention
FROM w JOIN c USING (user_id) JOIN s USING (cohort_week)
GROUP BY 1, 2
