SELECT s.year, s.month, s.carrier, coalesce(c.m_name, s.carrier_name) AS carrier_name,
    s.airport, s.airport_name, s.arr_flights, s.arr_del15, s.carrier_ct, s.weather_ct, s.nas_ct,
    s.security_ct, s.late_aircraft_ct, s.arr_cancelled, s.arr_diverted, s.arr_delay,
    s.carrier_delay, s.weather_delay, s.nas_delay, s.security_delay, s.late_aircraft_delay, s.date
FROM silver s LEFT JOIN carrier_matches c ON s.carrier = c.m_code
