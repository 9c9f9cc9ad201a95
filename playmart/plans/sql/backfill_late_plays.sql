WITH {{plays}},
newest AS (SELECT max(log_date) FROM activity_log)
SELECT epoch_ms(ts)::DATE AS play_date, count(*) FILTER (log_date < (FROM newest)) AS n_before,
    count(*) FILTER (log_date = (FROM newest)) AS n_added, count(*) AS n_after,
    bool_or(log_date = (FROM newest)) AS touched
FROM plays WHERE ts IS NOT NULL GROUP BY play_date
