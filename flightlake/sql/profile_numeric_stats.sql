SELECT 'arr_delay' AS column_name, min(arr_delay) AS min_value, max(arr_delay) AS max_value, avg(arr_delay) AS avg_value FROM arrival_stats
UNION ALL SELECT 'carrier_delay', min(carrier_delay), max(carrier_delay), avg(carrier_delay) FROM arrival_stats
UNION ALL SELECT 'weather_delay', min(weather_delay), max(weather_delay), avg(weather_delay) FROM arrival_stats
UNION ALL SELECT 'nas_delay', min(nas_delay), max(nas_delay), avg(nas_delay) FROM arrival_stats
UNION ALL SELECT 'security_delay', min(security_delay), max(security_delay), avg(security_delay) FROM arrival_stats
UNION ALL SELECT 'late_aircraft_delay', min(late_aircraft_delay), max(late_aircraft_delay), avg(late_aircraft_delay) FROM arrival_stats
