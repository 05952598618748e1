-- Reference result of the night_count_histogram analysis, in DuckDB SQL over the input tables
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
),
bins AS (
    SELECT CAST(range AS BIGINT) AS night_play_count
    FROM range(0, (SELECT greatest(13, coalesce(max(night_play_count), 0)) + 1 FROM profile))
),
bin_counts AS (SELECT CAST(night_play_count AS BIGINT) AS night_play_count, count(*) AS users FROM profile GROUP BY 1)
SELECT b.night_play_count, CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM bins b LEFT JOIN bin_counts c ON b.night_play_count = c.night_play_count
ORDER BY b.night_play_count
