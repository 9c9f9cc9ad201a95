WITH {{repaired_files}},
documents AS (
    SELECT file_path, CASE WHEN json_valid(repaired_text) AND regexp_matches(repaired_text, '^\s*\{')
        THEN repaired_text::JSON END AS doc
    FROM repaired_files WHERE regexp_matches(repaired_text, '\S')
),
fields AS (
    SELECT *, unnest(['artist_latitude', 'artist_longitude', 'duration', 'num_songs', 'year']) AS field FROM documents
)
SELECT file_path, 'not_object' AS reason, NULL::VARCHAR AS bad_field FROM documents WHERE doc IS NULL
UNION ALL
SELECT file_path, 'bad_type', min(field) FROM fields
WHERE json_type(doc, field) IN ('VARCHAR', 'BOOLEAN', 'ARRAY', 'OBJECT') GROUP BY file_path
