WITH {{plays}},
played AS (SELECT song AS title, count(*) AS n_plays FROM plays WHERE ts IS NOT NULL GROUP BY ALL),
listed AS (SELECT title, count(song_id) AS n_records, count(DISTINCT song_id) AS n_songs FROM records GROUP BY ALL)
SELECT title, n_plays, n_records, n_songs, n_plays * n_records AS n_fact_rows, n_fact_rows - n_plays AS n_excess_rows,
    n_excess_rows / sum(n_excess_rows) OVER () AS excess_share
FROM played JOIN listed USING (title) WHERE n_records > 1
