WITH {{plays}}, {{star}},
slots AS (SELECT (range // 24)::INTEGER AS weekday, (range % 24)::INTEGER AS hour FROM range(168))
SELECT weekday, hour, count(start_time) AS n_plays, count(*) FILTER (level = 'paid') AS n_paid,
    count(DISTINCT nullif(user_id, '')) AS n_listeners,
    count(start_time) / greatest(sum(count(start_time)) OVER (), 1) AS share
FROM slots LEFT JOIN (FROM songplays JOIN instants USING (start_time)) USING (weekday, hour)
GROUP BY weekday, hour
