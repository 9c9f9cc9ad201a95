songplays AS (
    SELECT p.ts AS start_time, p.userid AS user_id, p.level, r.song_id, r.artist_id, p.sessionid AS session_id,
        p.location, p.useragent AS user_agent, r.title
    FROM plays p JOIN records r ON r.title = p.song AND r.song_id IS NOT NULL
    WHERE p.ts IS NOT NULL
),
users AS (
    SELECT userid AS user_id, firstname AS first_name, lastname AS last_name, gender, level
    FROM plays WHERE userid IS NOT NULL GROUP BY ALL
),
songs AS (
    SELECT song_id, title, artist_id, TRY_CAST(trunc(year) AS INTEGER) AS year, duration
    FROM records WHERE song_id IS NOT NULL GROUP BY ALL
),
artists AS (
    SELECT artist_id, artist_name AS name, artist_location AS location, artist_latitude AS latitude,
        artist_longitude AS longitude
    FROM records WHERE artist_id IS NOT NULL GROUP BY ALL
),
instants AS (SELECT {{calendar}} FROM (SELECT DISTINCT ts FROM plays WHERE ts IS NOT NULL))
