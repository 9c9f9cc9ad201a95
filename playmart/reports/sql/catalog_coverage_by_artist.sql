WITH {{plays}},
last_plays AS (
    SELECT artist_id, song_id, max(ts) AS ts FROM records LEFT JOIN plays ON song = title
    WHERE artist_id IS NOT NULL AND song_id IS NOT NULL GROUP BY ALL
)
SELECT artist_id, count(*) AS n_songs, count(*) - count(ts) AS n_unplayed, count(ts) / count(*) AS played_share,
    max(ts) AS last_played_ts
FROM last_plays GROUP BY artist_id
