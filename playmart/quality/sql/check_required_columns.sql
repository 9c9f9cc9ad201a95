WITH {{plays}},
findings AS (
    SELECT 'songplays' AS table_name, 'start_time' AS column_name, count(*) AS n_candidates,
        count(*) - count(ts) AS n_null
    FROM plays JOIN records ON title = song AND song_id IS NOT NULL
    UNION ALL SELECT 'users', 'user_id', count(*), count(*) - count(userid) FROM plays
    UNION ALL SELECT 'time', 'start_time', count(*), count(*) - count(ts) FROM plays
    UNION ALL SELECT 'songs', 'song_id', count(*), count(*) - count(song_id) FROM records
    UNION ALL SELECT 'artists', 'artist_id', count(*), count(*) - count(artist_id) FROM records
)
SELECT *, CASE WHEN n_null = 0 THEN 'clean' WHEN table_name = 'songplays' THEN 'refused' ELSE 'filtered' END AS verdict
FROM findings
