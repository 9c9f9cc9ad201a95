WITH {{plays}},
active AS (
    SELECT DISTINCT userid, date_trunc('week', epoch_ms(ts))::DATE AS week FROM plays WHERE userid <> '' AND ts IS NOT NULL
),
members AS (
    SELECT userid, min(week) AS cohort_week, count(*) OVER (PARTITION BY min(week)) AS cohort_size
    FROM active GROUP BY userid
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since, count(*) AS n_active, cohort_size,
    count(*) / cohort_size AS retention
FROM active JOIN members USING (userid) GROUP BY cohort_week, weeks_since, cohort_size
