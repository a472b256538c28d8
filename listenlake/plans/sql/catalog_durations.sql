-- Duration and release date each catalog track's lookup yields, or a failed lookup.
WITH c AS (
  SELECT track_id,
         microformat IS NOT NULL AS has_struct,
         microformat.lengthSeconds AS len,
         microformat.releaseDate AS rel
  FROM track_catalog
), s AS (
  SELECT *,
         CASE WHEN NOT has_struct THEN NULL
              WHEN len IS NULL THEN 0
              WHEN regexp_matches(len, '^\s*[+-]?[0-9]+\s*$')
                THEN CAST(regexp_extract(len, '^\s*([+-]?[0-9]+)\s*$', 1) AS BIGINT)
         END AS secs
  FROM c
)
SELECT track_id,
       secs * 1000 AS duration_ms,
       CASE WHEN secs IS NOT NULL THEN rel END AS release_date,
       secs IS NOT NULL AS lookup_ok
FROM s
