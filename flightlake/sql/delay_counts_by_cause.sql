SELECT sum(carrier_ct) AS carrier_delay_count, sum(weather_ct) AS weather_delay_count,
    sum(nas_ct) AS nas_delay_count, sum(security_ct) AS security_delay_count,
    sum(late_aircraft_ct) AS late_aircraft_delay_count
FROM facts
