-- Reference result of the bad_timestamp_count analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM listens
)
SELECT CAST(count(*) AS BIGINT) AS bad_timestamps FROM parsed WHERE ts IS NULL
