SELECT *, CAST(CASE WHEN arr_delay < 15 THEN 1 ELSE 0 END AS INTEGER) AS on_time_flag
FROM arrival_stats
