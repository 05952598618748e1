-- Reference result of the weekly_song_chart analysis, in DuckDB SQL over the view listens.
WITH plays AS (
    SELECT CAST(date_trunc('week', try_cast("timestamp" AS TIMESTAMP)) AS DATE) AS week, song_id, count(*) AS plays
    FROM listens
    WHERE song_id IS NOT NULL
      AND regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_cast("timestamp" AS TIMESTAMP) IS NOT NULL
    GROUP BY ALL
),
chart AS (
    SELECT week, CAST(row_number() OVER (PARTITION BY week ORDER BY plays DESC, song_id) AS INTEGER) AS rank, song_id, plays
    FROM plays
    QUALIFY rank <= 20
)
SELECT c.week, c.rank, c.song_id, c.plays, p.rank AS last_week_rank
FROM chart c LEFT JOIN chart p ON p.song_id = c.song_id AND p.week = c.week - 7
