SELECT DISTINCT * FROM arrival_stats
