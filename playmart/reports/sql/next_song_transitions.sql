WITH {{consecutive_plays}}
SELECT song AS from_song, (row_number() OVER (PARTITION BY song ORDER BY count(*) DESC, next_song))::INTEGER AS next_rank,
    next_song AS to_song, count(*) AS n_transitions, count(*) / sum(count(*)) OVER (PARTITION BY song) AS probability
FROM consecutive_plays WHERE song <> next_song GROUP BY song, next_song QUALIFY next_rank <= 3
