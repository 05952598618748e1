-- Reference result of the late_arrival_counts analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM listens
)
SELECT CAST(received_at AS DATE) AS received_day, CAST(count(*) AS BIGINT) AS received,
       CAST(count(*) FILTER (WHERE ts IS NULL) AS BIGINT) AS invalid_time,
       CAST(count(*) FILTER (WHERE ts IS NOT NULL AND received_at > ts + INTERVAL 1 HOUR) AS BIGINT) AS late
FROM parsed GROUP BY 1
