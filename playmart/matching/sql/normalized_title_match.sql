WITH {{plays}},
known AS (SELECT title, song_id FROM records WHERE song_id IS NOT NULL AND title IS NOT NULL),
missed AS (SELECT song, count(*) AS n_plays FROM plays ANTI JOIN known ON title = song GROUP BY song),
forms AS (
    SELECT text, trim(regexp_replace(lower(nfc_normalize(text)), '[ \t\r\n]+', ' ', 'g'), ' ') AS normal_title
    FROM (SELECT song AS text FROM missed UNION SELECT title FROM known)
)
SELECT song, normal_title, n_plays, count(DISTINCT song_id) AS n_songs, min(song_id) AS song_id
FROM missed JOIN forms played ON played.text = song JOIN forms listed USING (normal_title)
    JOIN known ON title = listed.text
WHERE normal_title <> '' GROUP BY song, normal_title, n_plays
