WITH {{plays}},
pauses AS (
    SELECT userid, ts, ts - lag(ts) OVER (PARTITION BY userid ORDER BY ts) AS pause
    FROM plays WHERE userid <> '' AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000) OVER (PARTITION BY userid ORDER BY ts) AS session_no FROM pauses
)
SELECT userid AS user_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS n_plays
FROM numbered GROUP BY userid, session_no
