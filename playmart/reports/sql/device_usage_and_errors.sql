SELECT log_date, coalesce(nullif(regexp_extract(useragent, '\(([^;]*);', 1), ''), 'unknown') AS device,
    count(*) AS n_events, count(*) FILTER (page = 'NextSong') AS n_plays, count(*) FILTER (status >= 400) AS n_errors,
    n_errors / n_events AS error_rate, count(DISTINCT nullif(userid, '')) FILTER (status >= 400) AS n_affected
FROM activity_log GROUP BY log_date, device
