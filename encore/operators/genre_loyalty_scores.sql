-- Reference result of the genre_loyalty_scores analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH enriched AS (
    SELECT l.user_id, l.song_id, l.duration_sec, l."timestamp", t.title, t.artist, t.genre
    FROM listens l LEFT JOIN tracks t ON l.song_id = t.song_id
),
genre_counts AS (
    SELECT user_id, genre, CAST(count(*) AS BIGINT) AS plays FROM enriched GROUP BY user_id, genre
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, genre DESC NULLS LAST) AS rn
    FROM genre_counts
),
favorites AS (SELECT user_id, genre, plays FROM ranked WHERE rn = 1),
enriched_totals AS (
    SELECT user_id, CAST(count(*) AS BIGINT) AS total_plays FROM enriched GROUP BY user_id
),
loyalty AS (
    SELECT f.user_id, f.genre AS top_genre, f.plays AS top_genre_plays, t.total_plays,
           CAST(f.plays AS DOUBLE) / t.total_plays AS loyalty_score
    FROM favorites f LEFT JOIN enriched_totals t ON f.user_id = t.user_id
)
SELECT * FROM loyalty
