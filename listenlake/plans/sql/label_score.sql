-- Weighted feedback score per repository.
WITH repos AS (SELECT repo FROM issues UNION SELECT repo FROM workflow_runs),
weights(label, w) AS (VALUES ('bot:helpful', 2), ('bot:needs-work', -2), ('bot:wrong-category', -2),
                             ('bot:off-topic-correct', 1), ('bot:off-topic-wrong', -1), ('bot:resolved', 2),
                             ('bot:escalated', 0)),
hits AS (
  SELECT repo, lower(l.name) AS label FROM (
    SELECT repo, unnest(labels) AS l FROM issues
    WHERE pull_request IS NULL AND updated_at >= TIMESTAMP '2025-12-21 00:00:00')
)
SELECT r.repo, CAST(coalesce(sum(w.w), 0) AS BIGINT) AS score
FROM repos r LEFT JOIN (hits h JOIN weights w ON h.label = w.label) ON h.repo = r.repo
GROUP BY r.repo
