line_objects AS (
    SELECT *,
        CASE WHEN json_valid(line_text) AND regexp_matches(line_text, '^\s*\{') THEN line_text::JSON END AS doc
    FROM log_lines WHERE regexp_matches(line_text, '\S')
),
parsed_lines AS (
    SELECT file_path, line_no, line_text, doc,
        doc ->> 'artist' AS artist, doc ->> 'auth' AS auth, doc ->> 'firstName' AS firstname,
        doc ->> 'gender' AS gender, TRY_CAST(doc ->> 'itemInSession' AS INTEGER) AS iteminsession,
        doc ->> 'lastName' AS lastname, TRY_CAST(doc ->> 'length' AS DOUBLE) AS length, doc ->> 'level' AS level,
        doc ->> 'location' AS location, doc ->> 'method' AS method, doc ->> 'page' AS page,
        TRY_CAST(doc ->> 'registration' AS DOUBLE) AS registration,
        TRY_CAST(doc ->> 'sessionId' AS BIGINT) AS sessionid, doc ->> 'song' AS song,
        TRY_CAST(doc ->> 'status' AS INTEGER) AS status, TRY_CAST(doc ->> 'ts' AS BIGINT) AS ts,
        doc ->> 'userAgent' AS useragent, doc ->> 'userId' AS userid,
        CASE
            WHEN json_type(doc, 'itemInSession') <> 'NULL'
                AND (json_type(doc, 'itemInSession') NOT LIKE '%BIGINT' OR iteminsession IS NULL) THEN 'itemInSession'
            WHEN json_type(doc, 'length') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'length'
            WHEN json_type(doc, 'registration') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE') THEN 'registration'
            WHEN json_type(doc, 'sessionId') <> 'NULL'
                AND (json_type(doc, 'sessionId') NOT LIKE '%BIGINT' OR sessionid IS NULL) THEN 'sessionId'
            WHEN json_type(doc, 'status') <> 'NULL'
                AND (json_type(doc, 'status') NOT LIKE '%BIGINT' OR status IS NULL) THEN 'status'
            WHEN json_type(doc, 'ts') <> 'NULL' AND (json_type(doc, 'ts') NOT LIKE '%BIGINT' OR ts IS NULL) THEN 'ts'
        END AS bad_field,
        CASE WHEN doc IS NULL THEN 'not_object' WHEN bad_field IS NOT NULL THEN 'bad_type' END AS reason
    FROM line_objects
),
accepted_lines AS (SELECT * EXCLUDE (line_text, bad_field, reason) FROM parsed_lines WHERE reason IS NULL)
