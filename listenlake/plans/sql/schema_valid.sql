-- Outputs whose agent's rubric checks the schema: one JSON object holding summary and category.
WITH o AS (
  SELECT a.output_id, CASE WHEN json_valid(trim(a.output, E' \t\n\r')) THEN trim(a.output, E' \t\n\r') END AS out,
         r.rubricId FROM agent_outputs a
  JOIN rubrics r ON r.agentName = lower(trim(a.agent, E' \t\n\r'))
), item AS (
  SELECT rubricId, i.maxPoints AS max_points FROM (SELECT rubricId, unnest(items) AS i FROM rubrics)
  WHERE i.ruleId = 'schema_valid'
), d AS (
  SELECT o.output_id, item.max_points,
         coalesce(json_type(out) = 'OBJECT' AND json_exists(out, '$.summary')
                  AND json_exists(out, '$.category'), false) AS passed
  FROM o JOIN item ON item.rubricId = o.rubricId
)
SELECT output_id, passed, CAST(CASE WHEN passed THEN max_points ELSE 0 END AS INTEGER) AS points FROM d
