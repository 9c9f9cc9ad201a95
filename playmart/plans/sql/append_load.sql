WITH staged_events AS (
    SELECT if(log_date < DATE '2025-01-01', 1, 2) AS run, * FROM activity_log WHERE page = 'NextSong'
),
staged_songs AS (
    SELECT unnest([1, 2]) AS run, * FROM song_catalog
    UNION ALL BY NAME SELECT 2 AS run, * EXCLUDE (file_path, delivered_at) FROM song_updates
),
written AS (
    SELECT run, 'staging_events_table' AS name, ts::VARCHAR AS key FROM staged_events
    UNION ALL SELECT run, 'staging_songs_table', song_id FROM staged_songs
    UNION ALL SELECT e.run, 'songplays', (row_number() OVER ())::VARCHAR
        FROM staged_events e JOIN staged_songs s ON s.run = e.run AND s.title = e.song
        WHERE e.ts IS NOT NULL AND s.song_id IS NOT NULL
    UNION ALL SELECT run, 'users', userid FROM staged_events WHERE userid IS NOT NULL
        GROUP BY run, userid, firstname, lastname, gender, level
    UNION ALL SELECT run, 'songs', song_id FROM staged_songs WHERE song_id IS NOT NULL
        GROUP BY run, song_id, title, artist_id, TRY_CAST(trunc(year) AS INTEGER), duration
    UNION ALL SELECT run, 'artists', artist_id FROM staged_songs WHERE artist_id IS NOT NULL
        GROUP BY run, artist_id, artist_name, artist_location, artist_latitude, artist_longitude
    UNION ALL SELECT run, 'time', ts::VARCHAR FROM staged_events WHERE ts IS NOT NULL GROUP BY run, ts
),
counted AS (
    SELECT run_no, unnest(['staging_events_table', 'staging_songs_table', 'songplays', 'users', 'songs', 'artists',
        'time']) AS table_name
    FROM (VALUES (1), (2)) runs(run_no)
)
SELECT run_no, table_name, count(name) AS n_rows, count(DISTINCT key) AS n_keys
FROM counted LEFT JOIN written ON name = table_name AND run <= run_no AND run >= if(name LIKE 'staging%', run_no, 1)
GROUP BY ALL
