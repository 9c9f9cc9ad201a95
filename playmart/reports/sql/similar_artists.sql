WITH {{plays}},
heard AS (
    SELECT userid, sessionid, artist, count(*) OVER (PARTITION BY artist) AS n_sessions
    FROM plays WHERE userid IS NOT NULL AND sessionid IS NOT NULL AND artist IS NOT NULL
    GROUP BY userid, sessionid, artist
),
pairs AS (
    SELECT a.artist, b.artist AS similar_artist, count(*) AS n_shared,
        count(*) / (a.n_sessions + b.n_sessions - count(*)) AS similarity
    FROM heard a JOIN heard b USING (userid, sessionid) WHERE a.artist <> b.artist
    GROUP BY a.artist, b.artist, a.n_sessions, b.n_sessions HAVING count(*) >= 2
)
SELECT artist, (row_number() OVER (PARTITION BY artist ORDER BY similarity DESC, similar_artist))::INTEGER AS similar_rank,
    similar_artist, n_shared, similarity
FROM pairs QUALIFY similar_rank <= 5
