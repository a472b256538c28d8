-- Outputs whose agent's rubric checks the tool allow-list: pass, offending tools, points.
WITH o AS (
  SELECT a.output_id, a.tools, r.rubricId FROM agent_outputs a
  JOIN rubrics r ON r.agentName = lower(trim(a.agent, E' \t\n\r'))
), item AS (
  SELECT rubricId, i.maxPoints AS max_points FROM (SELECT rubricId, unnest(items) AS i FROM rubrics)
  WHERE i.ruleId = 'tool_allowlist'
), d AS (
  SELECT o.output_id, item.max_points,
         list_sort(list_distinct(list_filter(coalesce(o.tools, []),
           lambda t: t IS NULL OR t NOT IN ('search_docs', 'read_issue', 'run_query', 'list_repos')))) AS disallowed
  FROM o JOIN item ON item.rubricId = o.rubricId
)
SELECT output_id, len(disallowed) = 0 AS passed, disallowed,
       CAST(CASE WHEN len(disallowed) = 0 THEN max_points ELSE 0 END AS INTEGER) AS points
FROM d
