SELECT column_name, CAST(null_count AS BIGINT) AS null_count FROM (
    SELECT 'arr_delay' AS column_name, count(*) FILTER (WHERE arr_delay IS NULL) AS null_count FROM arrival_stats
    UNION ALL SELECT 'arr_flights', count(*) FILTER (WHERE arr_flights IS NULL) FROM arrival_stats
    UNION ALL SELECT 'carrier_delay', count(*) FILTER (WHERE carrier_delay IS NULL) FROM arrival_stats
    UNION ALL SELECT 'weather_delay', count(*) FILTER (WHERE weather_delay IS NULL) FROM arrival_stats
    UNION ALL SELECT 'nas_delay', count(*) FILTER (WHERE nas_delay IS NULL) FROM arrival_stats
    UNION ALL SELECT 'security_delay', count(*) FILTER (WHERE security_delay IS NULL) FROM arrival_stats
    UNION ALL SELECT 'late_aircraft_delay', count(*) FILTER (WHERE late_aircraft_delay IS NULL) FROM arrival_stats
    UNION ALL SELECT 'carrier', count(*) FILTER (WHERE carrier IS NULL OR carrier = '') FROM arrival_stats
    UNION ALL SELECT 'airport', count(*) FILTER (WHERE airport IS NULL OR airport = '') FROM arrival_stats
)
