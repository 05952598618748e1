-- Reference result of the duplicate_catalog_keys analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH variants AS (
    SELECT song_id, count(*) AS n
    FROM (SELECT DISTINCT song_id, title, artist, genre, mood FROM tracks) d
    GROUP BY song_id
)
SELECT t.song_id, CAST(count(*) AS BIGINT) AS catalog_rows,
       CAST(count(DISTINCT t.genre) AS BIGINT) AS genres,
       any_value(v.n) = 1 AS identical
FROM tracks t JOIN variants v ON t.song_id = v.song_id
GROUP BY t.song_id HAVING count(*) > 1
