plays AS (SELECT * FROM activity_log WHERE page = 'NextSong'),
records AS (SELECT * FROM song_catalog)
