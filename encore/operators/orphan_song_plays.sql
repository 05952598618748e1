-- Reference result of the orphan_song_plays analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
SELECT song_id, CAST(count(*) AS BIGINT) AS plays, CAST(count(DISTINCT user_id) AS BIGINT) AS listeners
FROM listens
WHERE song_id IS NOT NULL AND song_id NOT IN (SELECT song_id FROM tracks)
GROUP BY song_id
