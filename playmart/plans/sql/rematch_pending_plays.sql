WITH {{plays}},
arrivals AS (
    SELECT title, song_id, artist_id, min(delivered_at) AS known_at
    FROM song_updates WHERE song_id IS NOT NULL GROUP BY ALL
)
SELECT ts AS start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
    useragent AS user_agent, known_at
FROM plays JOIN arrivals ON title = song
WHERE ts IS NOT NULL AND NOT EXISTS (FROM records r WHERE r.title = song AND r.song_id IS NOT NULL)
