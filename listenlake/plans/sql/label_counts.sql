-- Tracked label occurrences per repository, seven rows each.
WITH repos AS (SELECT repo FROM issues UNION SELECT repo FROM workflow_runs),
tracked(label) AS (VALUES ('bot:helpful'), ('bot:needs-work'), ('bot:wrong-category'), ('bot:off-topic-correct'),
                          ('bot:off-topic-wrong'), ('bot:resolved'), ('bot:escalated')),
hits AS (
  SELECT repo, lower(l.name) AS label FROM (
    SELECT repo, unnest(labels) AS l FROM issues
    WHERE pull_request IS NULL AND updated_at >= TIMESTAMP '2025-12-21 00:00:00')
)
SELECT r.repo, t.label, count(h.label) AS n
FROM repos r CROSS JOIN tracked t
LEFT JOIN hits h ON h.repo = r.repo AND h.label = t.label
GROUP BY r.repo, t.label
