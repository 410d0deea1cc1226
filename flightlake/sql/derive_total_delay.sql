SELECT *, coalesce(carrier_delay, 0) + coalesce(weather_delay, 0) + coalesce(nas_delay, 0)
    + coalesce(security_delay, 0) + coalesce(late_aircraft_delay, 0) AS total_delay
FROM arrival_stats
