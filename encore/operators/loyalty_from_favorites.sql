-- Reference result of the loyalty_from_favorites analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH parsed AS (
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
    SELECT user_id, count(*) AS n FROM timed WHERE user_id IS NOT NULL GROUP BY user_id
)
SELECT f."user" AS user_id, f.genre AS top_genre, f.play_count AS top_genre_plays,
       CAST(coalesce(v.n, 0) AS BIGINT) AS total_plays,
       CASE WHEN coalesce(v.n, 0) > 0 THEN CAST(f.play_count AS DOUBLE) / v.n ELSE 0.0 END AS loyalty_score
FROM fav_genre_saved f LEFT JOIN valid_totals v ON f."user" = v.user_id
