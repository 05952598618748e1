-- Reference result of the artist_play_stats analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH enriched AS (
    SELECT l.user_id, l.song_id, l.duration_sec, l."timestamp", t.title, t.artist, t.genre
    FROM listens l LEFT JOIN tracks t ON l.song_id = t.song_id
)
SELECT artist, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
       CAST(count(DISTINCT song_id) AS BIGINT) AS songs, CAST(avg(duration_sec) AS DOUBLE) AS avg_duration_sec
FROM enriched WHERE artist IS NOT NULL GROUP BY artist
