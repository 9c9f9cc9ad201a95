WITH {{plays}}
SELECT date_trunc('hour', epoch_ms(ts)) AS hour_start, count(*) AS n_plays, count(*) FILTER (level = 'paid') AS n_paid,
    coalesce(sum(length) FILTER (isfinite(length) AND length > 0), 0) AS play_seconds
FROM (SELECT DISTINCT * EXCLUDE (log_date) FROM plays WHERE ts IS NOT NULL) GROUP BY hour_start
