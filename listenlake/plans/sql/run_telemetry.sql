-- Telemetry records of in-window bot runs with a telemetry artifact, with counter values.
WITH runs AS (
  SELECT DISTINCT w.repo, w.run_id FROM workflow_runs w
  WHERE w.workflow = 'supportbot.yml' AND w.created_at >= TIMESTAMP '2025-12-21 00:00:00'
    AND EXISTS (SELECT 1 FROM run_artifacts a WHERE a.repo = w.repo AND a.run_id = w.run_id
                AND lower(a.name) = 'supportbot-telemetry')
)
SELECT t.repo, t.run_id, t.file_path,
  CAST(coalesce(CASE WHEN regexp_matches(tokenUsage.totalTokens, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(tokenUsage.totalTokens, E' \t\n\r') AS DOUBLE), 0) END, 0) AS BIGINT) AS tokens,
  CAST(coalesce(CASE WHEN regexp_matches(commentCount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(commentCount, E' \t\n\r') AS DOUBLE), 0) END, 0) AS BIGINT) AS comments,
  CAST(coalesce(CASE WHEN regexp_matches(loopCount, '^\s*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\s*$')
        THEN round_even(CAST(trim(loopCount, E' \t\n\r') AS DOUBLE), 0) END, 0) AS BIGINT) AS loops
FROM telemetry_records t JOIN runs r ON t.repo = r.repo AND t.run_id = r.run_id
