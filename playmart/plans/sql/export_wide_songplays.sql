WITH {{plays}}, {{star}}
SELECT epoch_ms(start_time) AS played_at, year(played_at)::INTEGER AS year, month(played_at)::INTEGER AS month, user_id,
    (SELECT min(gender) FROM plays WHERE userid = f.user_id) AS gender, level, song_id, title,
    (SELECT max(duration) FROM records r WHERE r.song_id = f.song_id) AS duration, artist_id,
    (SELECT min(artist_name) FROM records r WHERE r.artist_id = f.artist_id) AS artist_name
FROM songplays f
