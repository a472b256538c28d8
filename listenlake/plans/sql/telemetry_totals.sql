-- Telemetry record count and counter totals of in-window bot runs with a telemetry artifact.
WITH repos AS (SELECT repo FROM issues UNION SELECT repo FROM workflow_runs),
runs AS (
  SELECT DISTINCT w.repo, w.run_id FROM workflow_runs w
  WHERE w.workflow = 'supportbot.yml' AND w.created_at >= TIMESTAMP '2025-12-21 00:00:00'
    AND EXISTS (SELECT 1 FROM run_artifacts a WHERE a.repo = w.repo AND a.run_id = w.run_id
                AND lower(a.name) = 'supportbot-telemetry')
),
vals AS (
  SELECT t.repo,
    coalesce(CASE WHEN regexp_matches(tokenUsage.totalTokens, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(tokenUsage.totalTokens, E' \t\n\r') AS DOUBLE), 0) END, 0) AS tokens,
    coalesce(CASE WHEN regexp_matches(commentCount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(commentCount, E' \t\n\r') AS DOUBLE), 0) END, 0) AS comments,
    coalesce(CASE WHEN regexp_matches(loopCount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(loopCount, E' \t\n\r') AS DOUBLE), 0) END, 0) AS loops
  FROM telemetry_records t JOIN runs r ON t.repo = r.repo AND t.run_id = r.run_id
)
SELECT r.repo, count(v.repo) AS telemetry_runs,
       CAST(coalesce(sum(v.tokens), 0) AS BIGINT) AS total_tokens,
       CAST(coalesce(sum(v.comments), 0) AS BIGINT) AS total_comments,
       CAST(coalesce(sum(v.loops), 0) AS BIGINT) AS total_loops
FROM repos r LEFT JOIN vals v ON v.repo = r.repo
GROUP BY r.repo
