-- Reference result of the user_genre_counts analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH enriched AS (
    SELECT l.user_id, l.song_id, l.duration_sec, l."timestamp", t.title, t.artist, t.genre
    FROM listens l LEFT JOIN tracks t ON l.song_id = t.song_id
),
genre_counts AS (
    SELECT user_id, genre, CAST(count(*) AS BIGINT) AS plays FROM enriched GROUP BY user_id, genre
)
SELECT user_id, genre, plays FROM genre_counts
