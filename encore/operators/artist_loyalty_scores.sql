-- Reference result of the artist_loyalty_scores analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH credited AS (
    SELECT l.user_id, t.artist
    FROM listens l JOIN tracks t ON l.song_id = t.song_id
    WHERE l.user_id IS NOT NULL AND t.artist IS NOT NULL
),
per_artist AS (
    SELECT user_id, artist, count(*) AS plays FROM credited GROUP BY user_id, artist
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, artist DESC) AS rn,
           sum(plays) OVER (PARTITION BY user_id) AS total
    FROM per_artist
)
SELECT user_id, artist AS top_artist, CAST(plays AS BIGINT) AS top_artist_plays,
       CAST(total AS BIGINT) AS credited_plays, CAST(plays AS DOUBLE) / total AS artist_loyalty_score
FROM ranked WHERE rn = 1
