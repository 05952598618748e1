-- Reference result of the user_listening_summary analysis, in DuckDB SQL over the input tables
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
parsed AS (
    SELECT *,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM listens
),
timed AS (
    SELECT *, CAST(hour(ts) AS INTEGER) AS hour, hour(ts) BETWEEN 0 AND 4 AS is_night
    FROM parsed WHERE ts IS NOT NULL
),
raw AS (SELECT user_id, count(*) AS total_plays FROM listens WHERE user_id IS NOT NULL GROUP BY user_id),
valid AS (SELECT user_id, count(*) AS valid_plays, count(*) FILTER (WHERE is_night) AS night_plays
          FROM timed WHERE user_id IS NOT NULL GROUP BY user_id),
enriched_totals AS (SELECT user_id, count(*) AS n FROM enriched GROUP BY user_id)
SELECT r.user_id, CAST(r.total_plays AS BIGINT) AS total_plays,
       CAST(coalesce(v.valid_plays, 0) AS BIGINT) AS valid_plays,
       CAST(coalesce(v.night_plays, 0) AS BIGINT) AS night_plays,
       CASE WHEN coalesce(v.valid_plays, 0) > 0 THEN CAST(v.night_plays AS DOUBLE) / v.valid_plays ELSE 0.0 END AS night_share,
       f.genre AS favorite_genre, f.plays AS favorite_genre_plays,
       CAST(f.plays AS DOUBLE) / e.n AS loyalty_score
FROM raw r
LEFT JOIN valid v ON r.user_id = v.user_id
LEFT JOIN favorites f ON r.user_id = f.user_id
LEFT JOIN enriched_totals e ON r.user_id = e.user_id
