-- Timed history entries in the play-message shape, before catalog enrichment.
WITH e AS (SELECT DISTINCT ON (poll_id, pos) * FROM listen_history),
c AS (
  SELECT *, CASE WHEN time <> '' THEN time WHEN videoAddedTime <> '' THEN videoAddedTime
                 WHEN timestamp <> '' THEN timestamp END AS raw
  FROM e
), p AS (
  SELECT *, CASE WHEN regexp_matches(raw, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})?$')
                 THEN try_cast(raw AS TIMESTAMPTZ) END AS parsed
  FROM c
), t AS (
  SELECT *, CASE WHEN raw IS NULL THEN CAST(polled_at AS TIMESTAMPTZ) ELSE parsed END AS tsz
  FROM p WHERE raw IS NULL OR parsed IS NOT NULL
), l AS (
  SELECT *, tsz AT TIME ZONE 'America/New_York' AS local,
         CAST(epoch_us(tsz AT TIME ZONE 'America/New_York') - epoch_us(tsz) AS BIGINT) // 1000000 AS off_s,
         epoch_us(tsz) % 1000000 AS micros
  FROM t
)
SELECT user_id, poll_id, pos, videoId AS track_id,
       CASE WHEN len(artists) > 0 THEN artists[1].artistId END AS artist_id,
       CASE WHEN len(artists) > 0 THEN artists[1].name END AS artist_name,
       strftime(local, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN micros = 0 THEN '' ELSE '.' || lpad(CAST(micros AS VARCHAR), 6, '0') END
       || CASE WHEN off_s < 0 THEN '-' ELSE '+' END
       || lpad(CAST(abs(off_s) // 3600 AS VARCHAR), 2, '0') || ':' || lpad(CAST((abs(off_s) % 3600) // 60 AS VARCHAR), 2, '0')
       AS local_time,
       title, album.name AS album_name, album.id AS album_id,
       CAST(NULL AS BIGINT) AS duration_ms, CAST(NULL AS VARCHAR) AS release_date
FROM l
