-- Each listener's ten newest non-empty recommendations by offset (no user is one group).
WITH r AS (
  SELECT partition, "offset", try(decode(value)) AS txt FROM topic_records WHERE topic = 'song_recommendations'
), d AS (
  SELECT partition, "offset",
         CASE WHEN regexp_matches(txt, '^\s*\{') AND json_valid(txt) AND json_type(txt) = 'OBJECT' THEN txt END AS j
  FROM r
), n AS (
  SELECT partition, "offset", json_extract_string(j, '$.user_id') AS user_id,
         json_extract_string(j, '$.recommendations') AS recommendations
  FROM d WHERE length(json_extract_string(j, '$.recommendations')) > 0
)
SELECT user_id, CAST(rank AS INTEGER) AS rank, "offset", recommendations FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC, partition DESC) AS rank FROM n)
WHERE rank <= 10
