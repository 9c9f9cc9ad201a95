WITH {{plays}},
levels AS (
    SELECT userid AS user_id, ts, max(level) AS level
    FROM plays WHERE userid <> '' AND ts IS NOT NULL AND level IS NOT NULL GROUP BY ALL
),
changes AS (SELECT * FROM levels QUALIFY level IS DISTINCT FROM lag(level) OVER (PARTITION BY user_id ORDER BY ts))
SELECT user_id, (row_number() OVER in_order)::INTEGER AS version_no, level, ts AS valid_from,
    lead(ts) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changes WINDOW in_order AS (PARTITION BY user_id ORDER BY ts)
