-- Reference result of the song_night_share analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM listens
)
SELECT song_id, CAST(count(*) AS BIGINT) AS plays,
       CAST(count(ts) AS BIGINT) AS valid_plays,
       CAST(count(*) FILTER (WHERE hour(ts) BETWEEN 0 AND 4) AS BIGINT) AS night_plays,
       CASE WHEN count(ts) > 0 THEN CAST(count(*) FILTER (WHERE hour(ts) BETWEEN 0 AND 4) AS DOUBLE) / count(ts)
            ELSE 0.0 END AS night_share
FROM parsed WHERE song_id IS NOT NULL GROUP BY song_id
