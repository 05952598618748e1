-- Reference result of the night_count_histogram_from_saved analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH saved_parsed AS (
    SELECT user_id, total_play_count, night_play_proportion,
           try_cast(regexp_replace(night_plays, '^\s+|\s+$', '', 'g') AS DOUBLE) AS d
    FROM night_owl_saved
),
saved_night AS (
    SELECT user_id,
           CASE WHEN d IS NULL OR isnan(d) OR isinf(d) THEN CAST(0 AS BIGINT)
                ELSE CAST(trunc(d) AS BIGINT) END AS night_play_count,
           total_play_count, night_play_proportion AS saved_share
    FROM saved_parsed
),
repaired AS (
    SELECT user_id, night_play_count,
           coalesce(saved_share, CASE WHEN total_play_count > 0
                                      THEN CAST(night_play_count AS DOUBLE) / total_play_count
                                      ELSE 0.0 END) AS night_play_proportion
    FROM saved_night
),
bins AS (
    SELECT CAST(range AS BIGINT) AS night_play_count
    FROM range(0, (SELECT greatest(13, coalesce(max(night_play_count), 0)) + 1 FROM repaired))
),
bin_counts AS (SELECT CAST(night_play_count AS BIGINT) AS night_play_count, count(*) AS users FROM repaired GROUP BY 1)
SELECT b.night_play_count, CAST(coalesce(c.users, 0) AS BIGINT) AS users
FROM bins b LEFT JOIN bin_counts c ON b.night_play_count = c.night_play_count
ORDER BY b.night_play_count
