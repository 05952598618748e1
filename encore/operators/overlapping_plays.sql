-- Reference result of the overlapping_plays analysis, in DuckDB SQL over the view play_deliveries:
-- every pair of a listener's plays is compared.
WITH last_delivery AS (
    SELECT *
    FROM play_deliveries
    QUALIFY row_number() OVER (
        PARTITION BY play_id
        ORDER BY received_at DESC, duration_sec DESC NULLS LAST, "timestamp" DESC NULLS LAST,
                 song_id DESC NULLS LAST, user_id DESC NULLS LAST
    ) = 1
),
timed AS (
    SELECT play_id, user_id, duration_sec,
           CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN epoch(try_cast("timestamp" AS TIMESTAMP)) END AS start
    FROM last_delivery
),
plays AS (
    SELECT play_id, user_id, start, start + duration_sec AS until
    FROM timed
    WHERE user_id IS NOT NULL AND start IS NOT NULL AND duration_sec > 0
),
-- The most plays run at some play's start.
per_play AS (
    SELECT a.user_id, a.play_id,
           count(*) FILTER (WHERE b.start <= a.start) AS at_start,
           count(*) > 1 AS meets_other
    FROM plays a JOIN plays b ON a.user_id = b.user_id AND b.start < a.until AND a.start < b.until
    GROUP BY ALL
)
SELECT user_id, count(*) AS plays, count(*) FILTER (WHERE meets_other) AS overlapping, max(at_start) AS most_at_once
FROM per_play
GROUP BY user_id
