WITH {{parsed_lines}}
SELECT * EXCLUDE (file_path, line_no, doc), {{calendar}}
FROM accepted_lines WHERE page = 'NextSong'
