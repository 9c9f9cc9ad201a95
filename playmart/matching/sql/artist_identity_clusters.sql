WITH RECURSIVE aliases AS (
    SELECT DISTINCT artist_id, nullif(lower(trim(artist_name, ' ')), '') AS name
    FROM song_catalog WHERE artist_id IS NOT NULL
),
reachable(artist_id, other_id) AS (
    SELECT artist_id, artist_id FROM aliases
    UNION
    SELECT r.artist_id, namesake.artist_id
    FROM reachable r JOIN aliases a ON a.artist_id = r.other_id JOIN aliases namesake ON namesake.name = a.name
)
SELECT artist_id, min(other_id) AS cluster_id, count(*) AS cluster_size FROM reachable GROUP BY artist_id
