WITH {{parsed_lines}}
SELECT * FROM activity_log
UNION ALL BY NAME
SELECT * EXCLUDE (line_no, doc),
    CASE WHEN json_type(doc, 'appBuild') LIKE '%BIGINT' THEN TRY_CAST(doc ->> 'appBuild' AS BIGINT) END AS appbuild
FROM accepted_lines
