-- Reference result of the avg_listen_time_per_song analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH stats AS (
    SELECT song_id, CAST(avg(duration_sec) AS DOUBLE) AS avg_duration_sec,
           CAST(count(*) AS BIGINT) AS play_count
    FROM listens GROUP BY song_id
)
SELECT s.song_id, t.title, t.artist, s.avg_duration_sec, s.play_count
FROM stats s LEFT JOIN tracks t ON s.song_id = t.song_id
ORDER BY s.play_count DESC, s.song_id NULLS FIRST, t.title NULLS FIRST, t.artist NULLS FIRST
