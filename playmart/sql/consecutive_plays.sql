consecutive_plays AS (
    SELECT song, ts, lead(song) OVER in_session AS next_song, lead(ts) OVER in_session AS next_ts
    FROM (
        SELECT DISTINCT userid, sessionid, ts, song FROM activity_log
        WHERE page = 'NextSong' AND userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL AND song IS NOT NULL
    )
    WINDOW in_session AS (PARTITION BY userid, sessionid ORDER BY ts, song)
    QUALIFY next_ts IS NOT NULL
)
