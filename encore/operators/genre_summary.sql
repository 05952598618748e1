-- Reference result of the genre_summary analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH enriched AS (
    SELECT l.user_id, l.song_id, l.duration_sec, l."timestamp", t.title, t.artist, t.genre
    FROM listens l LEFT JOIN tracks t ON l.song_id = t.song_id
),
genre_counts AS (
    SELECT user_id, genre, CAST(count(*) AS BIGINT) AS plays FROM enriched GROUP BY user_id, genre
),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY plays DESC, genre DESC NULLS LAST) AS rn
    FROM genre_counts
),
favorites AS (SELECT user_id, genre, plays FROM ranked WHERE rn = 1),
per_genre AS (
    SELECT genre, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners,
           CAST(avg(duration_sec) AS DOUBLE) AS avg_duration_sec
    FROM enriched GROUP BY genre
),
fans AS (SELECT genre, count(*) AS fans FROM favorites WHERE user_id IS NOT NULL GROUP BY genre)
SELECT g.genre, g.plays, g.listeners, g.avg_duration_sec, CAST(coalesce(f.fans, 0) AS BIGINT) AS fans
FROM per_genre g LEFT JOIN fans f ON g.genre IS NOT DISTINCT FROM f.genre
