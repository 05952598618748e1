-- Reference result of the artist_payout_shares analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH artists AS (
    SELECT song_id, max(artist) AS artist FROM tracks GROUP BY song_id
), paid AS (
    SELECT l.user_id, a.artist
    FROM listens l LEFT JOIN artists a ON l.song_id = a.song_id
    WHERE l.duration_sec >= 30 AND l.user_id IS NOT NULL
), listeners AS (
    SELECT user_id, count(*) AS plays FROM paid GROUP BY user_id
)
SELECT p.artist,
       CAST(count(*) AS BIGINT) AS plays,
       count(*) / CAST((SELECT count(*) FROM paid) AS DOUBLE) AS pooled_share,
       sum(1 / CAST(l.plays AS DOUBLE)) / (SELECT count(*) FROM listeners) AS listener_share
FROM paid p JOIN listeners l ON p.user_id = l.user_id
GROUP BY p.artist
