SELECT song_id, title, artist_id, TRY_CAST(trunc(year) AS INTEGER) AS year, duration, delivered_at,
    count(*) OVER (PARTITION BY song_id) AS n_updates
FROM song_updates WHERE song_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY song_id ORDER BY delivered_at DESC, file_path DESC) = 1
