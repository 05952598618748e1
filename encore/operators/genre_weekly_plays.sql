-- Reference result of the genre_weekly_plays analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH parsed AS (
    SELECT song_id,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM listens
)
SELECT t.genre, CAST(date_trunc('week', p.ts) AS DATE) AS week_start, CAST(count(*) AS BIGINT) AS plays
FROM parsed p LEFT JOIN tracks t ON p.song_id = t.song_id
WHERE p.ts IS NOT NULL
GROUP BY 1, 2
