WITH {{plays}},
batches AS (
    SELECT date_trunc('month', log_date)::DATE AS batch_month, count(*) AS n_rows,
        min(ts) AS min_start_time, max(ts) AS max_start_time
    FROM plays JOIN records ON title = song AND song_id IS NOT NULL
    WHERE ts IS NOT NULL GROUP BY ALL
)
SELECT batch_month, n_rows, (sum(n_rows) OVER so_far - n_rows)::BIGINT AS min_id,
    (sum(n_rows) OVER so_far - 1)::BIGINT AS max_id, min_start_time, max_start_time
FROM batches WINDOW so_far AS (ORDER BY batch_month)
