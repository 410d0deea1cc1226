SELECT sum(carrier_delay) AS carrier_delay_minutes, sum(weather_delay) AS weather_delay_minutes,
    sum(nas_delay) AS nas_delay_minutes, sum(security_delay) AS security_delay_minutes,
    sum(late_aircraft_delay) AS late_aircraft_delay_minutes
FROM facts
