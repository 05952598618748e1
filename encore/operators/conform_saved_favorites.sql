-- Reference result of the conform_saved_favorites analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
SELECT "user" AS user_id, genre, play_count AS plays FROM fav_genre_saved
