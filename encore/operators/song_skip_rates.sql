-- Reference result of the song_skip_rates analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH usable AS (
    SELECT song_id, duration_sec FROM listens
    WHERE song_id IS NOT NULL
)
SELECT song_id,
       CAST(count(*) FILTER (WHERE duration_sec >= 0) AS BIGINT) AS timed_plays,
       CAST(count(*) FILTER (WHERE duration_sec >= 0 AND duration_sec < 30) AS BIGINT) AS skips,
       CASE WHEN count(*) FILTER (WHERE duration_sec >= 0) > 0
            THEN CAST(count(*) FILTER (WHERE duration_sec >= 0 AND duration_sec < 30) AS DOUBLE)
                 / count(*) FILTER (WHERE duration_sec >= 0)
            ELSE 0.0 END AS skip_share
FROM usable GROUP BY song_id
