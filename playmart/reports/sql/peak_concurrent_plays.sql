WITH {{plays}},
spans AS (
    SELECT ts, ts + ceil(length) * 1000 AS finish FROM plays WHERE ts IS NOT NULL AND isfinite(length) AND length > 0
),
loads AS (
    SELECT ts, sum(change) OVER (ORDER BY instant)::BIGINT AS load
    FROM (SELECT ts, ts::DOUBLE AS instant, 1 AS change FROM spans UNION ALL SELECT NULL, finish, -1 FROM spans)
)
SELECT epoch_ms(ts)::DATE AS play_date, count(*) AS n_started, max(load) AS peak_plays,
    first(ts ORDER BY load DESC, ts) AS peak_ts
FROM loads WHERE ts IS NOT NULL GROUP BY play_date
