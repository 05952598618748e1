-- Reference result of the favorite_song_per_user analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH per_song AS (
    SELECT user_id, song_id, CAST(count(*) AS BIGINT) AS plays FROM listens
    WHERE user_id IS NOT NULL AND song_id IS NOT NULL GROUP BY user_id, song_id
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, song_id DESC) AS rn FROM per_song
)
SELECT user_id, song_id, plays FROM ranked WHERE rn = 1
