WITH timed AS (FROM activity_log WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND ts IS NOT NULL),
plays AS (SELECT DISTINCT userid, sessionid, ts, song FROM timed WHERE page = 'NextSong'),
reactions AS (SELECT DISTINCT userid, sessionid, ts, page FROM timed WHERE page IN ('Like', 'Dislike', 'AddToList')),
credits AS (
    SELECT song, page FROM reactions
    ASOF JOIN (SELECT userid, sessionid, ts, max(song) AS song FROM plays GROUP BY ALL) USING (userid, sessionid, ts)
    UNION ALL SELECT song, 'NextSong' FROM plays
)
SELECT song, count(*) FILTER (page = 'NextSong') AS n_plays, count(*) FILTER (page = 'Like') AS n_likes,
    count(*) FILTER (page = 'Dislike') AS n_dislikes, count(*) FILTER (page = 'AddToList') AS n_adds,
    n_likes / nullif(n_likes + n_dislikes, 0) AS approval
FROM credits WHERE song IS NOT NULL GROUP BY song
