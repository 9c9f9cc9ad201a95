WITH {{plays}}
SELECT {{calendar}}, if(min(log_date) < DATE '2025-01-01', 1, 2) AS load_no
FROM plays WHERE ts IS NOT NULL GROUP BY ts
