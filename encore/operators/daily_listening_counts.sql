-- Reference result of the daily_listening_counts analysis, in DuckDB SQL over the input tables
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
)
SELECT CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
       CAST(count(*) FILTER (WHERE is_night) AS BIGINT) AS night_plays
FROM timed GROUP BY 1
