-- Reference result of the top_songs_per_genre analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH enriched AS (
    SELECT l.user_id, l.song_id, l.duration_sec, l."timestamp", t.title, t.artist, t.genre
    FROM listens l LEFT JOIN tracks t ON l.song_id = t.song_id
),
per_song AS (
    SELECT genre, song_id, CAST(count(*) AS BIGINT) AS plays FROM enriched
    WHERE genre IS NOT NULL GROUP BY genre, song_id
),
ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY genre ORDER BY plays DESC, song_id) AS INTEGER) AS rank
    FROM per_song
)
SELECT genre, rank, song_id, plays FROM ranked WHERE rank <= 10
