WITH RECURSIVE attempts AS (
    SELECT userid, ts, CASE
        WHEN page = 'NextSong' AND level = 'free' THEN 1 WHEN page = 'Upgrade' THEN 2
        WHEN page = 'ConfirmUpgrade' THEN 3 WHEN page = 'NextSong' AND level = 'paid' THEN 4 END AS step_no
    FROM activity_log WHERE userid <> '' AND ts IS NOT NULL
),
reached AS (
    SELECT userid, step_no, min(ts) AS ts, NULL::BIGINT AS wait FROM attempts WHERE step_no = 1 GROUP BY userid, step_no
    UNION ALL
    SELECT a.userid, a.step_no, min(a.ts), min(a.ts - r.ts)
    FROM reached r JOIN attempts a ON a.userid = r.userid AND a.step_no = r.step_no + 1 AND a.ts > r.ts
    GROUP BY a.userid, a.step_no
)
SELECT step_no, count(userid) AS n_listeners,
    count(userid) / nullif(lag(count(userid)) OVER (ORDER BY step_no), 0) AS conversion,
    median(wait)::DOUBLE AS median_wait_ms
FROM (VALUES (1), (2), (3), (4)) steps(step_no) LEFT JOIN reached USING (step_no) GROUP BY step_no
