-- Outputs whose agent's rubric checks follow-up questions: pass, question count, points.
WITH o AS (
  SELECT a.output_id, a.questions, a.missing_fields, r.rubricId FROM agent_outputs a
  JOIN rubrics r ON r.agentName = lower(trim(a.agent, E' \t\n\r'))
), item AS (
  SELECT rubricId, i.maxPoints AS max_points FROM (SELECT rubricId, unnest(items) AS i FROM rubrics)
  WHERE i.ruleId = 'question_mapping'
), d AS (
  SELECT o.output_id, item.max_points, coalesce(len(o.questions), 0) AS n,
         list_transform(coalesce(o.questions, []), lambda q: q.field) AS fields, o.missing_fields
  FROM o JOIN item ON item.rubricId = o.rubricId
), c AS (
  SELECT output_id, max_points, n,
         n <= 3
         AND len(list_distinct(fields)) = len(fields)
         AND len(list_filter(fields, lambda f: f IS NULL OR NOT coalesce(list_contains(missing_fields, f), false))) = 0
         AS passed
  FROM d
)
SELECT output_id, passed, CAST(n AS INTEGER) AS questions,
       CAST(CASE WHEN passed THEN max_points ELSE 0 END AS INTEGER) AS points
FROM c
