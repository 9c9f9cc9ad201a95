WITH {{plays}}, {{star}},
favourites AS (
    SELECT user_id, artist_id AS top_artist_id FROM songplays WHERE artist_id IS NOT NULL GROUP BY user_id, artist_id
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, artist_id) = 1
)
SELECT user_id, count(*) AS n_plays, count(DISTINCT session_id) AS n_sessions, count(DISTINCT song_id) AS n_songs,
    count(DISTINCT artist_id) AS n_artists, min(start_time) AS first_start_time, max(start_time) AS last_start_time,
    top_artist_id
FROM songplays LEFT JOIN favourites USING (user_id) WHERE user_id IS NOT NULL GROUP BY ALL
