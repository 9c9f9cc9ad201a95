WITH {{plays}},
missed AS (
    SELECT song, count(*) AS n_plays, count(DISTINCT nullif(userid, '')) AS n_listeners,
        min(ts) AS first_ts, max(ts) AS last_ts
    FROM plays WHERE song IS NOT NULL AND NOT EXISTS (FROM records WHERE title = song AND song_id IS NOT NULL)
    GROUP BY song
)
SELECT song, if(EXISTS (FROM records WHERE title = song), 'no_song_id', 'not_in_catalog') AS cause, * EXCLUDE (song)
FROM missed
