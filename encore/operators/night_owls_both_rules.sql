-- Reference result of the night_owls_both_rules analysis, in DuckDB SQL over the input tables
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
)
SELECT p.* FROM proportions p
WHERE p.night_play_proportion >= 0.2
  AND p.user_id IN (SELECT user_id FROM night_counts WHERE night_play_count >= 10)
