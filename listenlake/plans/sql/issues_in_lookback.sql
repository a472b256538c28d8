-- Issues updated in the seven days before 2025-12-28 (no upper bound).
SELECT repo, number, state, updated_at FROM issues
WHERE pull_request IS NULL AND updated_at >= TIMESTAMP '2025-12-21 00:00:00'
