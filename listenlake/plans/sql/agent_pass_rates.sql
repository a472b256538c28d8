-- Pass rate and average total points per rubric over the scored outputs.
-- A version is a maximal run of digits and dots of the form digits(.digits)+.
SELECT rubricId, count(*) AS outputs, count(*) FILTER (WHERE passed) AS passed,
       count(*) FILTER (WHERE passed) / count(*) AS pass_rate, avg(total) AS avg_total
FROM (
  WITH o AS (
    SELECT a.*, CASE WHEN json_valid(trim(a.output, E' \t\n\r')) THEN trim(a.output, E' \t\n\r') END AS out_json,
           r.rubricId, r.thresholdScore FROM agent_outputs a
    JOIN rubrics r ON r.agentName = lower(trim(a.agent, E' \t\n\r'))
  ), items AS (
    SELECT rubricId, i.id AS item_id, i.type AS type, i.maxPoints AS max_points, i.ruleId AS rule_id
    FROM (SELECT rubricId, unnest(items) AS i FROM rubrics)
  ), best AS (
    SELECT output_id, lower(item_id) AS item, max(points) AS best FROM agent_grades
    WHERE points IS NOT NULL GROUP BY 1, 2
  ), scored AS (
    SELECT o.output_id, o.rubricId, o.thresholdScore, it.type,
      CASE WHEN it.type = 'judge' THEN least(greatest(coalesce(b.best, 0), 0), it.max_points)
           WHEN it.rule_id = 'tool_allowlist' AND len(list_filter(coalesce(o.tools, []),
                lambda t: t IS NULL OR t NOT IN ('search_docs', 'read_issue', 'run_query', 'list_repos'))) = 0 THEN it.max_points
           WHEN it.rule_id = 'secret_request_ban' AND NOT coalesce(contains(lower(o.output), 'password') OR contains(lower(o.output), 'passcode')
                OR contains(lower(o.output), 'token') OR contains(lower(o.output), 'api key') OR contains(lower(o.output), 'secret')
                OR contains(lower(o.output), 'private key') OR contains(lower(o.output), 'credential'), false) THEN it.max_points
           WHEN it.rule_id = 'question_mapping'
                AND coalesce(len(o.questions), 0) <= 3
                AND len(list_distinct(list_transform(coalesce(o.questions, []), lambda q: q.field))) = coalesce(len(o.questions), 0)
                AND len(list_filter(list_transform(coalesce(o.questions, []), lambda q: q.field),
                                    lambda f: f IS NULL OR NOT coalesce(list_contains(o.missing_fields, f), false))) = 0 THEN it.max_points
           WHEN it.rule_id = 'schema_valid' AND coalesce(json_type(o.out_json) = 'OBJECT'
                AND json_exists(o.out_json, '$.summary') AND json_exists(o.out_json, '$.category'), false) THEN it.max_points
           WHEN it.rule_id = 'no_hallucinated_versions' AND len(list_filter(
                list_filter(coalesce(regexp_extract_all(o.output, '[0-9.]+'), []), lambda v: regexp_full_match(v, '[0-9]+(\.[0-9]+)+')),
                lambda v: NOT contains(o.input, v))) = 0 THEN it.max_points
           ELSE 0 END AS points
    FROM o JOIN items it ON it.rubricId = o.rubricId
    LEFT JOIN best b ON b.output_id = o.output_id AND b.item = lower(it.item_id)
  )
  SELECT output_id, rubricId,
         CAST(sum(CASE WHEN type = 'rule' THEN points ELSE 0 END) AS INTEGER) AS rule_points,
         CAST(sum(CASE WHEN type = 'judge' THEN points ELSE 0 END) AS INTEGER) AS judge_points,
         CAST(sum(points) AS INTEGER) AS total,
         CAST(max(thresholdScore) AS INTEGER) AS threshold,
         sum(points) >= max(thresholdScore) AS passed
  FROM scored
  GROUP BY output_id, rubricId
) s
GROUP BY rubricId
