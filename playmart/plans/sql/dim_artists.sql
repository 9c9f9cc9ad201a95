WITH {{plays}}, {{star}}
SELECT * FROM artists
