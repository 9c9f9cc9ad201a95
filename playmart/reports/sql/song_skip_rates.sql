WITH {{consecutive_plays}}
SELECT song, count(*) AS n_judged, count(*) FILTER (next_ts - ts < 30000) AS n_skipped, n_skipped / n_judged AS skip_rate
FROM consecutive_plays GROUP BY song
