-- DuckDB's levenshtein counts bytes, so each pair's characters are first mapped to single bytes.
WITH {{plays}},
known AS (SELECT title, song_id, artist_name FROM records WHERE song_id IS NOT NULL AND title IS NOT NULL),
missed AS (
    SELECT artist, song, count(*) AS n_plays FROM plays ANTI JOIN known ON title = song WHERE song <> '' GROUP BY ALL
),
pairs AS (
    SELECT *, list_distinct(regexp_extract_all(song || title, '(?s).')) AS alphabet
    FROM missed JOIN known ON artist_name = artist AND abs(length(song) - length(title)) <= 2
),
measured AS (
    SELECT *, array_to_string(alphabet, '') AS letters,
        array_to_string([chr(i::INTEGER) FOR i IN generate_series(1, len(alphabet))], '') AS bytes,
        levenshtein(translate(song, letters, bytes), translate(title, letters, bytes))::INTEGER AS distance
    FROM pairs
)
SELECT artist, song, song_id, title, distance, n_plays FROM measured WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY artist, song ORDER BY distance, song_id, title) = 1
