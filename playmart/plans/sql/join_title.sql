WITH {{plays}}, {{star}}
SELECT * EXCLUDE (title) FROM songplays
