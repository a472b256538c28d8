-- Repositories without an open tracking issue.
WITH repos AS (SELECT repo FROM issues UNION SELECT repo FROM workflow_runs),
t AS (
  SELECT DISTINCT repo FROM issues
  WHERE lower(state) = 'open' AND lower(title) = 'bot performance summary'
    AND len(list_filter(labels, lambda x: lower(x.name) = 'bot:performance')) > 0
)
SELECT repo, 'Bot Performance Summary' AS title, 'bot:performance' AS label
FROM repos WHERE repo NOT IN (SELECT repo FROM t)
