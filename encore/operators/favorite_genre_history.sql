-- Reference result of the favorite_genre_history analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH parsed AS (
    SELECT user_id, song_id,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM listens
), daily AS (
    SELECT p.user_id, t.genre, CAST(p.ts AS DATE) AS day, count(*) AS plays
    FROM parsed p LEFT JOIN tracks t ON p.song_id = t.song_id
    WHERE p.ts IS NOT NULL AND p.user_id IS NOT NULL
    GROUP BY 1, 2, 3
), days AS (
    SELECT DISTINCT user_id, day FROM daily
), so_far AS (
    SELECT a.user_id, a.day, d.genre, sum(d.plays) AS plays
    FROM days a JOIN daily d ON a.user_id = d.user_id AND d.day <= a.day
    GROUP BY 1, 2, 3
), favorites AS (
    SELECT user_id, day, genre FROM so_far
    QUALIFY row_number() OVER (PARTITION BY user_id, day ORDER BY plays DESC, genre DESC NULLS LAST) = 1
), starts AS (
    SELECT * FROM favorites
    WINDOW w AS (PARTITION BY user_id ORDER BY day)
    QUALIFY row_number() OVER w = 1 OR genre IS DISTINCT FROM lag(genre) OVER w
)
SELECT user_id, genre, day AS from_day,
       CAST(lead(day) OVER (PARTITION BY user_id ORDER BY day) - 1 AS DATE) AS until_day
FROM starts
