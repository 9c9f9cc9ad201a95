ts AS start_time, hour(epoch_ms(ts))::INTEGER AS hour, day(epoch_ms(ts))::INTEGER AS day,
week(epoch_ms(ts))::INTEGER AS week, month(epoch_ms(ts))::INTEGER AS month, year(epoch_ms(ts))::INTEGER AS year,
(isodow(epoch_ms(ts)) - 1)::INTEGER AS weekday
