WITH {{plays}},
active AS (
    SELECT DISTINCT userid, epoch_ms(ts)::DATE AS day, min(day) OVER (PARTITION BY userid) AS first_day
    FROM plays WHERE userid <> '' AND ts IS NOT NULL
)
SELECT play_date, count(DISTINCT userid) FILTER (day = play_date) AS active_1d,
    count(DISTINCT userid) FILTER (day > play_date - 7) AS active_7d, count(DISTINCT userid) AS active_28d,
    count(DISTINCT userid) FILTER (first_day = play_date) AS n_new
FROM (SELECT DISTINCT day AS play_date FROM active) JOIN active ON day BETWEEN play_date - 27 AND play_date
GROUP BY play_date
