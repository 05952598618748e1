-- Reference result of the dataset_counts analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
SELECT CAST((SELECT count(*) FROM listens) AS BIGINT) AS total_logs,
       CAST((SELECT count(*) FROM tracks) AS BIGINT) AS total_songs
