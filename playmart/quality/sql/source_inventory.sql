WITH files AS (
    SELECT 'logs' AS source, file_path, sum(strlen(line_text) + 1) AS size FROM log_lines GROUP BY ALL
    UNION ALL SELECT 'songs', file_path, octet_length(file_bytes) FROM song_files
)
SELECT source, regexp_replace(file_path, '/?[^/]*$', '') AS folder, count(*) AS n_files,
    count(*) FILTER (size = 0) AS n_empty, sum(size)::BIGINT AS n_bytes, max(size)::BIGINT AS max_bytes,
    min(file_path) AS first_file
FROM files GROUP BY ALL
