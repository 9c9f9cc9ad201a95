SELECT artist_id, TRY_CAST(round(artist_latitude) AS DECIMAL(18, 0)) AS artist_latitude, artist_location,
    TRY_CAST(round(artist_longitude) AS DECIMAL(18, 0)) AS artist_longitude, artist_name,
    TRY_CAST(round(duration) AS DECIMAL(18, 0)) AS duration, TRY_CAST(round(num_songs) AS DECIMAL(18, 0)) AS num_songs,
    song_id, title, TRY_CAST(round(year) AS DECIMAL(18, 0)) AS year, count(*) AS n_records
FROM song_catalog GROUP BY ALL
