WITH {{parsed_lines}}
SELECT * EXCLUDE (doc), {{calendar}}
FROM accepted_lines WHERE page = 'NextSong'
