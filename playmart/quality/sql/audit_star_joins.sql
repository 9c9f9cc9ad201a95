WITH {{plays}}, {{star}},
lookups AS (
    SELECT 'users' AS dimension, user_id IS NULL AS no_key,
        (SELECT count(*) FROM users d WHERE d.user_id = f.user_id) AS n_found FROM songplays f
    UNION ALL SELECT 'songs', song_id IS NULL, (SELECT count(*) FROM songs d WHERE d.song_id = f.song_id) FROM songplays f
    UNION ALL SELECT 'artists', artist_id IS NULL,
        (SELECT count(*) FROM artists d WHERE d.artist_id = f.artist_id) FROM songplays f
    UNION ALL SELECT 'time', start_time IS NULL,
        (SELECT count(*) FROM instants d WHERE d.start_time = f.start_time) FROM songplays f
)
SELECT dimension, count(n_found) AS n_fact_rows, count(*) FILTER (no_key) AS n_null_key,
    count(*) FILTER (NOT no_key AND n_found = 0) AS n_orphan, count(*) FILTER (n_found = 1) AS n_single,
    count(*) FILTER (n_found > 1) AS n_multiple, coalesce(sum(n_found), 0)::BIGINT AS n_joined_rows
FROM (VALUES ('users'), ('songs'), ('artists'), ('time')) names(dimension) LEFT JOIN lookups USING (dimension)
GROUP BY dimension
