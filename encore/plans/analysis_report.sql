-- Reference result of the analysis_report analysis, in DuckDB SQL over the input tables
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
),
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM listens
),
timed AS (
    SELECT *, CAST(hour(ts) AS INTEGER) AS hour, hour(ts) BETWEEN 0 AND 4 AS is_night
    FROM parsed WHERE ts IS NOT NULL
),
night_counts AS (
    SELECT user_id, CAST(count(*) AS BIGINT) AS night_play_count FROM timed WHERE is_night GROUP BY user_id
),
raw_totals AS (
    SELECT user_id, CAST(count(*) AS BIGINT) AS total_play_count FROM listens GROUP BY user_id
),
proportions AS (
    SELECT n.user_id, n.night_play_count, t.total_play_count,
           CAST(n.night_play_count AS DOUBLE) / t.total_play_count AS night_play_proportion
    FROM night_counts n LEFT JOIN raw_totals t ON n.user_id = t.user_id
),
song_rows AS (
    SELECT count(*) AS n
    FROM (SELECT song_id FROM listens GROUP BY song_id) s LEFT JOIN tracks t ON s.song_id = t.song_id
)
SELECT 'user_favorite_genres' AS folder, CAST((SELECT count(*) FROM favorites) AS BIGINT) AS rows
UNION ALL SELECT 'avg_listen_time_per_song', CAST((SELECT n FROM song_rows) AS BIGINT)
UNION ALL SELECT 'genre_loyalty_scores_all', CAST((SELECT count(*) FROM loyalty) AS BIGINT)
UNION ALL SELECT 'genre_loyalty_scores_above_0_8',
                 CAST((SELECT count(*) FROM loyalty WHERE loyalty_score > 0.8) AS BIGINT)
UNION ALL SELECT 'night_owl_users_by_count',
                 CAST((SELECT count(*) FROM night_counts WHERE night_play_count >= 10) AS BIGINT)
UNION ALL SELECT 'night_owl_users_by_proportion',
                 CAST((SELECT count(*) FROM proportions WHERE night_play_proportion >= 0.2) AS BIGINT)
