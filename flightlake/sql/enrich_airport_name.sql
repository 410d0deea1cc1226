SELECT s.year, s.month, s.carrier, s.carrier_name, s.airport,
    coalesce(a.m_name, s.airport_name) AS airport_name,
    s.arr_flights, s.arr_del15, s.carrier_ct, s.weather_ct, s.nas_ct,
    s.security_ct, s.late_aircraft_ct, s.arr_cancelled, s.arr_diverted, s.arr_delay,
    s.carrier_delay, s.weather_delay, s.nas_delay, s.security_delay, s.late_aircraft_delay, s.date,
    a.m_country AS iso_country
FROM silver s LEFT JOIN airport_matches a ON s.airport = a.m_code
