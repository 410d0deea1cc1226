SELECT count(*) AS row_count FROM arrival_stats
