WITH {{plays}},
numbered AS (SELECT row_number() OVER () AS play_no, * FROM plays WHERE ts IS NOT NULL)
SELECT ts AS start_time, userid AS user_id, level, song_id, artist_id, sessionid AS session_id, location,
    useragent AS user_agent,
    CASE WHEN song_id IS NULL THEN 'none' WHEN artist_name = artist THEN 'title_artist' ELSE 'title' END AS match_kind
FROM numbered LEFT JOIN (FROM records WHERE song_id IS NOT NULL) ON title = song
QUALIFY row_number() OVER (
    PARTITION BY play_no
    ORDER BY coalesce(artist_name = artist, false) DESC,
        CASE WHEN isfinite(duration) AND isfinite(length) THEN abs(duration - length) END NULLS LAST,
        song_id, artist_id NULLS LAST
) = 1
