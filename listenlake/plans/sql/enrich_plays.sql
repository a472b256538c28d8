-- Raw play records with catalog duration and release date; failed lookups keep the play.
WITH r AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'listening_events'
), d AS (
  SELECT partition, "offset",
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
), c AS (
  SELECT track_id,
         CASE WHEN microformat IS NULL THEN NULL
              WHEN microformat.lengthSeconds IS NULL THEN 0
              WHEN regexp_matches(microformat.lengthSeconds, '^\s*[+-]?[0-9]+\s*$')
                THEN CAST(regexp_extract(microformat.lengthSeconds, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
         END AS secs,
         microformat.releaseDate AS rel
  FROM track_catalog
)
SELECT d.partition, d."offset", json_extract_string(j, '$.user_id') AS user_id,
       json_extract_string(j, '$.track_id') AS track_id,
       c.secs * 1000 AS duration_ms,
       CASE WHEN c.secs IS NOT NULL THEN c.rel END AS release_date,
       coalesce(c.secs IS NOT NULL, false) AS matched
FROM d LEFT JOIN c ON c.track_id = json_extract_string(d.j, '$.track_id')
