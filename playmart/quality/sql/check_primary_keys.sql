WITH {{plays}}, {{star}}
SELECT 'users' AS table_name, user_id AS key_value, count(*) AS n_rows,
    concat_ws(',',
        CASE WHEN count(DISTINCT [first_name]) > 1 THEN 'first_name' END,
        CASE WHEN count(DISTINCT [last_name]) > 1 THEN 'last_name' END,
        CASE WHEN count(DISTINCT [gender]) > 1 THEN 'gender' END,
        CASE WHEN count(DISTINCT [level]) > 1 THEN 'level' END) AS differing_columns
FROM users GROUP BY user_id HAVING count(*) > 1
UNION ALL
SELECT 'songs', song_id, count(*),
    concat_ws(',',
        CASE WHEN count(DISTINCT [title]) > 1 THEN 'title' END,
        CASE WHEN count(DISTINCT [artist_id]) > 1 THEN 'artist_id' END,
        CASE WHEN count(DISTINCT [year]) > 1 THEN 'year' END,
        CASE WHEN count(DISTINCT [duration]) > 1 THEN 'duration' END)
FROM songs GROUP BY song_id HAVING count(*) > 1
UNION ALL
SELECT 'artists', artist_id, count(*),
    concat_ws(',',
        CASE WHEN count(DISTINCT [name]) > 1 THEN 'name' END,
        CASE WHEN count(DISTINCT [location]) > 1 THEN 'location' END,
        CASE WHEN count(DISTINCT [latitude]) > 1 THEN 'latitude' END,
        CASE WHEN count(DISTINCT [longitude]) > 1 THEN 'longitude' END)
FROM artists GROUP BY artist_id HAVING count(*) > 1
