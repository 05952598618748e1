-- Reference result of the night_owl_favorite_genres analysis, in DuckDB SQL over the input tables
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
)
SELECT f.genre, CAST(count(*) AS BIGINT) AS night_owls
FROM favorites f JOIN night_counts n ON f.user_id = n.user_id
WHERE n.night_play_count >= 10
GROUP BY f.genre
