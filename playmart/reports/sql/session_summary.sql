SELECT userid AS user_id, sessionid AS session_id, min(ts) AS start_time, max(ts) AS end_time, count(*) AS n_events,
    count(*) FILTER (page = 'NextSong') AS n_plays, count(DISTINCT song) FILTER (page = 'NextSong') AS n_titles,
    coalesce(sum(length) FILTER (page = 'NextSong' AND isfinite(length) AND length > 0), 0) AS play_seconds,
    first(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS entry_page,
    last(page ORDER BY ts, iteminsession NULLS FIRST, page NULLS FIRST) AS exit_page
FROM activity_log WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL GROUP BY userid, sessionid
