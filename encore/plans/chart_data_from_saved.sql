-- Reference result of the chart_data_from_saved job, in DuckDB SQL over the views loyalty_saved
-- and night_owl_saved.
WITH night AS (
    SELECT user_id, total_play_count, night_play_proportion,
           try_cast(regexp_replace(night_plays, '^\s+|\s+$', '', 'g') AS DOUBLE) AS d
    FROM night_owl_saved
),
shares AS (
    SELECT user_id,
           coalesce(night_play_proportion,
                    CASE WHEN total_play_count > 0 AND d IS NOT NULL AND NOT isnan(d) AND NOT isinf(d)
                         THEN trunc(d) / total_play_count ELSE 0.0 END) AS share
    FROM night
)
SELECT user_id,
       CASE WHEN genre_loyalty IS NULL OR isnan(genre_loyalty) THEN 0.0 ELSE genre_loyalty END AS loyalty_score,
       coalesce(share, 0.0) AS night_play_proportion
FROM loyalty_saved LEFT JOIN shares USING (user_id)
