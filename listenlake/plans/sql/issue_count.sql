-- In-window issue rows per repository, zero included.
WITH repos AS (SELECT repo FROM issues UNION SELECT repo FROM workflow_runs)
SELECT r.repo, count(i.repo) AS issue_count
FROM repos r LEFT JOIN issues i
  ON i.repo = r.repo AND i.pull_request IS NULL AND i.updated_at >= TIMESTAMP '2025-12-21 00:00:00'
GROUP BY r.repo
