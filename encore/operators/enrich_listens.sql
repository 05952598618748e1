-- Reference result of the enrich_listens analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
SELECT l.user_id, l.song_id, l."timestamp", l.duration_sec, l.received_at,
       t.title, t.artist, t.genre, t.mood
FROM listens l LEFT JOIN tracks t ON l.song_id = t.song_id
