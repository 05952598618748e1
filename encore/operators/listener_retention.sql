-- Reference result of the listener_retention analysis, in DuckDB SQL over the view listens.
WITH weeks AS (
    SELECT DISTINCT user_id, CAST(date_trunc('week', try_cast("timestamp" AS TIMESTAMP)) AS DATE) AS week
    FROM listens
    WHERE user_id IS NOT NULL
      AND regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      AND try_cast("timestamp" AS TIMESTAMP) IS NOT NULL
),
firsts AS (SELECT user_id, min(week) AS first_week FROM weeks GROUP BY user_id),
sizes AS (SELECT first_week, count(*) AS everyone FROM firsts GROUP BY first_week)
SELECT first_week, CAST((week - first_week) // 7 AS INTEGER) AS weeks_later,
       count(*) AS listeners, count(*) / CAST(any_value(everyone) AS DOUBLE) AS share
FROM weeks JOIN firsts USING (user_id) JOIN sizes USING (first_week)
GROUP BY ALL
