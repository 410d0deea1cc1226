SELECT year, sum(carrier_delay) AS carrier_minutes, sum(weather_delay) AS weather_minutes,
    sum(nas_delay) AS nas_minutes, sum(security_delay) AS security_minutes,
    sum(late_aircraft_delay) AS late_aircraft_minutes
FROM facts
GROUP BY year
