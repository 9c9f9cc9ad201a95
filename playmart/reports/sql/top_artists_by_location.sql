WITH {{plays}}, {{star}},
ranked AS (
    SELECT location, (row_number() OVER (PARTITION BY location ORDER BY count(*) DESC, artist_id))::INTEGER AS artist_rank,
        artist_id, count(*) AS n_plays, count(*) / sum(count(*)) OVER (PARTITION BY location) AS share
    FROM songplays WHERE location IS NOT NULL AND artist_id IS NOT NULL GROUP BY location, artist_id
)
SELECT location, artist_rank, artist_id,
    (SELECT min(artist_name) FROM records r WHERE r.artist_id = ranked.artist_id) AS artist_name, n_plays, share
FROM ranked WHERE artist_rank <= 5
