-- Reference result of the hourly_histogram analysis, in DuckDB SQL over the input tables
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
hours AS (SELECT CAST(range AS INTEGER) AS hour FROM range(0, 24)),
per_hour AS (SELECT hour, count(*) AS listens FROM timed GROUP BY hour)
SELECT h.hour, CAST(coalesce(p.listens, 0) AS BIGINT) AS listens
FROM hours h LEFT JOIN per_hour p ON h.hour = p.hour ORDER BY h.hour
