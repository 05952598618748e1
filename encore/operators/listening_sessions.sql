-- Reference result of the listening_sessions analysis, in DuckDB SQL over the input tables
-- (listens, tracks, fav_genre_saved, night_owl_saved registered as views).
WITH parsed AS (
    SELECT user_id,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS ts
    FROM listens
),
gaps AS (
    SELECT user_id,
           date_diff('second', lag(ts) OVER (PARTITION BY user_id ORDER BY ts), ts) AS gap
    FROM parsed WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT user_id,
       CAST(count(*) FILTER (WHERE gap IS NULL OR gap > 1800) AS BIGINT) AS sessions,
       CAST(coalesce(sum(gap) FILTER (WHERE gap <= 1800), 0) AS DOUBLE)
           / count(*) FILTER (WHERE gap IS NULL OR gap > 1800) AS mean_session_sec
FROM gaps GROUP BY user_id
