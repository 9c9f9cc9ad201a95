WITH {{plays}}, {{star}},
weekly AS (
    SELECT date_trunc('week', epoch_ms(start_time))::DATE AS week_start, song_id, min(title) AS title,
        count(*) AS n_plays, count(DISTINCT nullif(user_id, '')) AS n_listeners
    FROM songplays GROUP BY ALL
),
ranked AS (
    SELECT *, (row_number() OVER (PARTITION BY week_start ORDER BY n_plays DESC, song_id))::INTEGER AS chart_rank
    FROM weekly
)
SELECT c.week_start, c.chart_rank, c.song_id, c.title, c.n_plays, c.n_listeners, p.chart_rank AS previous_rank
FROM ranked c LEFT JOIN ranked p ON p.song_id = c.song_id AND p.week_start = c.week_start - 7
WHERE c.chart_rank <= 10
