WITH {{repaired_files}},
texts AS (
    SELECT 'logs' AS source, line_text AS text FROM log_lines UNION ALL SELECT 'songs', repaired_text FROM repaired_files
),
objects AS (
    SELECT source, CASE WHEN json_valid(text) AND regexp_matches(text, '^\s*\{') THEN text::JSON END AS doc FROM texts
),
members AS (SELECT source, unnest(json_keys(doc)) AS field, nullif(unnest(json_type(doc, '$.*')), 'NULL') AS kind FROM objects)
SELECT source, field,
    CASE
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT')) THEN 'long'
        WHEN bool_and(kind IN ('BIGINT', 'UBIGINT', 'DOUBLE')) THEN 'double'
        WHEN min(kind) = max(kind) AND min(kind) <> 'VARCHAR' THEN lower(min(kind))
        ELSE 'string'
    END AS inferred_type,
    count(*) AS n_present, count(*) - count(kind) AS n_null,
    if(source = 'logs',
        field IN ('artist', 'auth', 'firstName', 'gender', 'itemInSession', 'lastName', 'length', 'level', 'location',
            'method', 'page', 'registration', 'sessionId', 'song', 'status', 'ts', 'userAgent', 'userId'),
        field IN ('artist_id', 'artist_latitude', 'artist_location', 'artist_longitude', 'artist_name', 'duration',
            'num_songs', 'song_id', 'title', 'year')) AS is_declared
FROM members GROUP BY source, field
