{{repaired_files}},
file_objects AS (
    SELECT CASE WHEN json_valid(repaired_text) AND regexp_matches(repaired_text, '^\s*\{')
        THEN repaired_text::JSON END AS doc
    FROM repaired_files
),
accepted_files AS (
    SELECT doc ->> 'artist_id' AS artist_id, TRY_CAST(doc ->> 'artist_latitude' AS DOUBLE) AS artist_latitude,
        doc ->> 'artist_location' AS artist_location,
        TRY_CAST(doc ->> 'artist_longitude' AS DOUBLE) AS artist_longitude, doc ->> 'artist_name' AS artist_name,
        TRY_CAST(doc ->> 'duration' AS DOUBLE) AS duration, TRY_CAST(doc ->> 'num_songs' AS DOUBLE) AS num_songs,
        doc ->> 'song_id' AS song_id, doc ->> 'title' AS title, TRY_CAST(doc ->> 'year' AS DOUBLE) AS year
    FROM file_objects
    WHERE doc IS NOT NULL AND NOT list_has_any(
        json_type(doc, ['artist_latitude', 'artist_longitude', 'duration', 'num_songs', 'year']),
        ['VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT'])
)
