WITH {{plays}}, {{star}},
counts AS (
    SELECT 'staging_events_table' AS table_name, count(*) AS expected_rows, count(*) AS actual_rows FROM plays
    UNION ALL SELECT 'staging_songs_table', count(*), count(*) FROM records
    UNION ALL SELECT 'songplays',
        (SELECT count(ts) FROM plays WHERE song IN (SELECT title FROM records WHERE song_id IS NOT NULL)), count(*)
        FROM songplays
    UNION ALL SELECT 'users', (SELECT count(DISTINCT userid) FROM plays), count(*) FROM users
    UNION ALL SELECT 'songs', (SELECT count(DISTINCT song_id) FROM records), count(*) FROM songs
    UNION ALL SELECT 'artists', (SELECT count(DISTINCT artist_id) FROM records), count(*) FROM artists
    UNION ALL SELECT 'time', (SELECT count(DISTINCT ts) FROM plays), count(*) FROM instants
)
SELECT *, expected_rows = actual_rows AS passed FROM counts
