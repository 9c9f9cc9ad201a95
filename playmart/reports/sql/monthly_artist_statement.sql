WITH {{plays}}, {{star}},
facts AS (
    SELECT year, month, artist_id, nullif(user_id, '') AS listener,
        (SELECT max(duration) FROM songs s
         WHERE s.song_id = f.song_id AND isfinite(duration) AND duration > 0) AS seconds,
        12 * year + month = min(12 * year + month) OVER (PARTITION BY artist_id, user_id) AS is_new,
        user_id IN (SELECT user_id FROM users WHERE level = 'paid') AS has_paid
    FROM songplays f JOIN instants USING (start_time) WHERE artist_id IS NOT NULL
)
SELECT year, month, artist_id, (SELECT min(name) FROM artists a WHERE a.artist_id = facts.artist_id) AS artist_name,
    count(*) AS n_plays, coalesce(sum(seconds), 0) AS play_seconds, count(DISTINCT listener) AS n_listeners,
    count(DISTINCT listener) FILTER (is_new) AS n_new_listeners,
    count(DISTINCT listener) FILTER (has_paid) AS n_ever_paid
FROM facts GROUP BY year, month, artist_id
