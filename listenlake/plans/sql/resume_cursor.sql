-- Saved cursor each account resumes from (no reset).
SELECT u.user_id, c.last_ts AS start_ts, c.last_ts IS NOT NULL AS resumed
FROM (SELECT DISTINCT user_id FROM listen_history) u
LEFT JOIN ingest_cursors c ON c.user_id = u.user_id
