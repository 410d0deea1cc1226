SELECT * FROM arrival_stats WHERE arr_flights >= 0 AND arr_delay >= 0
