WITH {{plays}}, {{star}},
dormant AS (
    SELECT userid AS gone FROM activity_log WHERE userid <> '' GROUP BY 1
    HAVING count(*) FILTER (ts >= epoch_ms(TIMESTAMP '2025-01-01')) = 0
),
staged AS (FROM plays LEFT JOIN dormant ON gone = userid)
SELECT 'staging_events_table' AS table_name, count(*) AS n_before, count(*) - count(gone) AS n_after,
    count(DISTINCT gone) AS n_users_erased
FROM staged
UNION ALL SELECT 'songplays', count(*), count(*) - count(gone), count(DISTINCT gone)
FROM songplays LEFT JOIN dormant ON gone = user_id
UNION ALL SELECT 'users', count(*), count(*) - count(gone), count(DISTINCT gone)
FROM users LEFT JOIN dormant ON gone = user_id
UNION ALL SELECT 'time', count(DISTINCT ts), count(DISTINCT ts) FILTER (gone IS NULL), 0 FROM staged
UNION ALL SELECT 'staging_songs_table', count(*), count(*), 0 FROM records
UNION ALL SELECT 'songs', count(*), count(*), 0 FROM songs
UNION ALL SELECT 'artists', count(*), count(*), 0 FROM artists
