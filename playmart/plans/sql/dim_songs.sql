WITH {{plays}}, {{star}}
SELECT * FROM songs
