WITH {{plays}}, {{star}}
SELECT grouping(play_month, level, location)::INTEGER AS rolled_up, play_month, level, location, count(*) AS n_plays,
    count(DISTINCT nullif(user_id, '')) AS n_listeners, count(DISTINCT song_id) AS n_songs
FROM (SELECT *, date_trunc('month', epoch_ms(start_time))::DATE AS play_month FROM songplays)
GROUP BY CUBE (play_month, level, location) HAVING count(*) > 0
