-- Kaplan-Meier estimate of how long night owls and other listeners stay.
WITH timed AS (
    SELECT user_id,
           CASE WHEN regexp_full_match(timestamp, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_cast(timestamp AS TIMESTAMP) END AS ts
    FROM listens WHERE user_id IS NOT NULL
),
owls AS (
    SELECT user_id, count(*) FILTER (hour(ts) <= 4) / count(*) >= 0.2 AND count(*) FILTER (hour(ts) <= 4) > 0 AS night_owl
    FROM timed GROUP BY user_id
),
cut_off AS (SELECT max(ts)::DATE - 14 AS day FROM timed),
stays AS (
    SELECT user_id, min(ts)::DATE AS first, max(ts)::DATE AS last FROM timed WHERE ts IS NOT NULL GROUP BY user_id
),
spans AS (
    SELECT night_owl, last <= day AS stopped, CASE WHEN last <= day THEN last - first ELSE day - first END AS days
    FROM stays JOIN owls USING (user_id), cut_off WHERE first <= day
),
steps AS (
    SELECT a.night_owl, a.days,
           (SELECT count(*) FROM spans b WHERE b.night_owl = a.night_owl AND b.days >= a.days) AS at_risk,
           count(*) FILTER (a.stopped) AS stopped
    FROM spans a GROUP BY a.night_owl, a.days
)
SELECT night_owl, days::INTEGER AS days, at_risk, stopped,
       (SELECT product(1 - s.stopped / s.at_risk) FROM steps s WHERE s.night_owl = t.night_owl AND s.days <= t.days) AS survival
FROM steps t
