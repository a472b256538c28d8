-- The first 50 entries of every snapshot by position.
SELECT DISTINCT user_id, poll_id, pos, polled_at, videoId
FROM listen_history
WHERE pos < 50
