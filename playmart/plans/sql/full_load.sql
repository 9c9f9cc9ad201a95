WITH {{parsed_lines}}, {{accepted_files}},
plays AS (SELECT * FROM accepted_lines WHERE page = 'NextSong'),
records AS (SELECT * FROM accepted_files),
{{star}}
SELECT 'staging_events_table' AS table_name, count(*) AS n_rows, count(DISTINCT ts) AS n_keys FROM plays
UNION ALL SELECT 'staging_songs_table', count(*), count(DISTINCT song_id) FROM records
UNION ALL SELECT 'songplays', count(*), count(*) FROM songplays
UNION ALL SELECT 'users', count(*), count(DISTINCT user_id) FROM users
UNION ALL SELECT 'songs', count(*), count(DISTINCT song_id) FROM songs
UNION ALL SELECT 'artists', count(*), count(DISTINCT artist_id) FROM artists
UNION ALL SELECT 'time', count(*), count(DISTINCT start_time) FROM instants
