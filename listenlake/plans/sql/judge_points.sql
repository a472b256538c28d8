-- Greatest supplied grade of each output's judged item, clamped to the item's range.
WITH o AS (
  SELECT a.output_id, r.rubricId FROM agent_outputs a
  JOIN rubrics r ON r.agentName = lower(trim(a.agent, E' \t\n\r'))
),
items AS (
  SELECT rubricId, i.id AS item_id, i.maxPoints AS max_points
  FROM (SELECT rubricId, unnest(items) AS i FROM rubrics) WHERE i.type = 'judge'
),
best AS (
  SELECT output_id, lower(item_id) AS item, max(points) AS best FROM agent_grades
  WHERE points IS NOT NULL GROUP BY 1, 2
)
SELECT o.output_id, it.item_id,
       CAST(least(greatest(coalesce(b.best, 0), 0), it.max_points) AS INTEGER) AS points,
       b.best IS NOT NULL AS graded
FROM o JOIN items it ON it.rubricId = o.rubricId
LEFT JOIN best b ON b.output_id = o.output_id AND b.item = lower(it.item_id)
