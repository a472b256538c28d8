-- Outputs whose agent's rubric checks versions: versions stated but absent from the input.
-- A version is a maximal run of digits and dots of the form digits(.digits)+.
WITH o AS (
  SELECT a.output_id, a.output, a.input, r.rubricId FROM agent_outputs a
  JOIN rubrics r ON r.agentName = lower(trim(a.agent, E' \t\n\r'))
), item AS (
  SELECT rubricId, i.maxPoints AS max_points FROM (SELECT rubricId, unnest(items) AS i FROM rubrics)
  WHERE i.ruleId = 'no_hallucinated_versions'
), d AS (
  SELECT o.output_id, item.max_points,
         list_sort(list_distinct(list_filter(
           list_filter(coalesce(regexp_extract_all(o.output, '[0-9.]+'), []), lambda v: regexp_full_match(v, '[0-9]+(\.[0-9]+)+')),
           lambda v: NOT contains(o.input, v)))) AS unknown_versions
  FROM o JOIN item ON item.rubricId = o.rubricId
)
SELECT output_id, len(unknown_versions) = 0 AS passed, unknown_versions,
       CAST(CASE WHEN len(unknown_versions) = 0 THEN max_points ELSE 0 END AS INTEGER) AS points
FROM d
