WITH cells AS (
    SELECT 'activity_log' AS table_name, *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM activity_log) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'song_catalog', *
    FROM (SELECT COLUMNS(*)::VARCHAR FROM song_catalog) UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(*)))
),
declared AS (
    SELECT 'activity_log' AS table_name, column_name, column_type = 'VARCHAR' AS is_text FROM (DESCRIBE activity_log)
    UNION ALL SELECT 'song_catalog', column_name, column_type = 'VARCHAR' FROM (DESCRIBE song_catalog)
)
SELECT table_name, column_name, count(cells.column_name) AS n_rows,
    (count(*) OVER (PARTITION BY table_name))::INTEGER AS n_columns,
    count(cells.column_name) - count(value) AS n_null, count(DISTINCT value) AS n_distinct,
    CASE WHEN is_text THEN count(*) FILTER (value = '') END AS n_empty,
    CASE WHEN is_text THEN max(length(value))::INTEGER END AS max_chars
FROM declared LEFT JOIN cells USING (table_name, column_name)
GROUP BY table_name, column_name, is_text
