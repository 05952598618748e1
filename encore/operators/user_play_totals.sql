-- Reference result of the user_play_totals analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
SELECT user_id, CAST(count(*) AS BIGINT) AS total_plays FROM listens GROUP BY user_id
