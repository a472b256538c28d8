-- One row per rubric item with the rubric's threshold.
SELECT rubricId, agentName, i.id AS item_id, i.type AS type, i.maxPoints AS max_points,
       i.ruleId AS rule_id, thresholdScore AS threshold
FROM (SELECT rubricId, agentName, thresholdScore, unnest(items) AS i FROM rubrics)
