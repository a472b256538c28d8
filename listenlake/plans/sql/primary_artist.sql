-- First listed artist of each history entry and the number of others.
SELECT DISTINCT ON (poll_id, pos) poll_id, pos,
       CASE WHEN len(artists) > 0 THEN artists[1].artistId END AS artist_id,
       CASE WHEN len(artists) > 0 THEN artists[1].name END AS artist_name,
       CAST(greatest(coalesce(len(artists), 0) - 1, 0) AS INTEGER) AS other_artists
FROM listen_history
