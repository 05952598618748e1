-- Reference result of the loyalty_vs_night analysis, in DuckDB SQL over the input tables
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
valid_totals AS (
    SELECT user_id, count(*) AS total FROM timed WHERE user_id IS NOT NULL GROUP BY user_id
),
valid_nights AS (
    SELECT user_id, count(*) AS night FROM timed WHERE user_id IS NOT NULL AND is_night GROUP BY user_id
),
profile AS (
    SELECT t.user_id, CAST(t.total AS BIGINT) AS total_play_count,
           CAST(coalesce(n.night, 0) AS BIGINT) AS night_play_count,
           CAST(coalesce(n.night, 0) AS DOUBLE) / t.total AS night_play_proportion
    FROM valid_totals t LEFT JOIN valid_nights n ON t.user_id = n.user_id
)
SELECT l.user_id, coalesce(l.loyalty_score, 0.0) AS loyalty_score,
       coalesce(p.night_play_proportion, 0.0) AS night_play_proportion
FROM loyalty l LEFT JOIN profile p ON l.user_id = p.user_id
