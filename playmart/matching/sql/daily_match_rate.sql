WITH {{plays}},
matches AS (
    SELECT ts, (SELECT count(song_id) FROM records WHERE title = song) AS n FROM plays WHERE ts IS NOT NULL
)
SELECT epoch_ms(ts)::DATE AS play_date, count(*) AS n_plays, count(*) FILTER (n = 0) AS n_unmatched,
    count(*) FILTER (n = 1) AS n_single, count(*) FILTER (n > 1) AS n_multiple, sum(n)::BIGINT AS n_fact_rows,
    count(*) FILTER (n > 0) / count(*) AS match_rate
FROM matches GROUP BY play_date
