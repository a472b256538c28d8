-- History entries and distinct tracks per catalog lookup outcome.
WITH e AS (SELECT DISTINCT ON (poll_id, pos) poll_id, pos, videoId FROM listen_history),
o AS (
  SELECT track_id,
         CASE WHEN microformat IS NULL THEN 'failed'
              WHEN microformat.lengthSeconds IS NULL THEN 'no_length'
              WHEN regexp_matches(microformat.lengthSeconds, '^\s*[+-]?[0-9]+\s*$') THEN 'ok'
              ELSE 'failed' END AS outcome
  FROM track_catalog
)
SELECT coalesce(o.outcome, 'no_row') AS outcome, count(*) AS entries, count(DISTINCT e.videoId) AS tracks
FROM e LEFT JOIN o ON e.videoId = o.track_id
GROUP BY 1
