SELECT * EXCLUDE (log_date), min(log_date) AS first_log_date, count(*) AS n_copies FROM activity_log GROUP BY ALL
