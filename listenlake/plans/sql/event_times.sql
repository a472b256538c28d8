-- Event time of each play record as an instant, and its lag behind the append time.
WITH r AS (
  SELECT topic, partition, "offset", timestamp AS appended_at, try(decode(value)) AS txt FROM topic_records
  WHERE topic IN ('listening_events', 'listening_events_enriched')
), d AS (
  SELECT topic, partition, "offset", appended_at,
         json_extract_string(CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT'
                                  THEN txt END, '$.timestamp') AS raw
  FROM r
), t AS (
  SELECT *, CASE WHEN regexp_matches(raw, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                 THEN try_cast(raw AS TIMESTAMPTZ) END AS tz
  FROM d
)
SELECT topic, partition, "offset", raw, CAST(tz AS TIMESTAMP) AS ts,
       CAST(floor((epoch_us(CAST(appended_at AS TIMESTAMPTZ)) - epoch_us(tz)) / 1000000.0) AS BIGINT) AS lag_seconds
FROM t
