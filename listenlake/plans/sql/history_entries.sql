-- Flat scan of history snapshots, one row per (poll_id, pos), with entries per poll.
WITH e AS (SELECT DISTINCT ON (poll_id, pos) * FROM listen_history)
SELECT user_id, poll_id, polled_at, pos, time, videoAddedTime, timestamp, videoId, title,
       album.name AS album_name, album.id AS album_id,
       CAST(coalesce(len(artists), 0) AS INTEGER) AS artist_count,
       count(*) OVER (PARTITION BY poll_id) AS entries_in_poll
FROM e
