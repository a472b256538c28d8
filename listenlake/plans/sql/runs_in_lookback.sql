-- Support-bot workflow runs created in the lookback window.
SELECT repo, run_id, created_at FROM workflow_runs
WHERE workflow = 'supportbot.yml' AND created_at >= TIMESTAMP '2025-12-21 00:00:00'
