WITH {{plays}}, {{star}},
decades AS (
    SELECT song_id, coalesce(floor(max(year) FILTER (year BETWEEN 1 AND 9999) / 10) * 10, -1)::INTEGER AS decade
    FROM records GROUP BY song_id
)
SELECT level, decade, count(*) AS n_plays, count(DISTINCT song_id) AS n_songs,
    count(*) / sum(count(*)) OVER (PARTITION BY level) AS share
FROM songplays JOIN decades USING (song_id) WHERE level IS NOT NULL GROUP BY level, decade
