SELECT year, month, carrier, carrier_name, airport, airport_name, arr_flights, arr_del15,
    carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct, arr_cancelled, arr_diverted,
    arr_delay, carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
    source_file, received_at
FROM (
    SELECT *, row_number() OVER (
        PARTITION BY year, month, carrier, airport
        ORDER BY received_at DESC, source_file DESC, carrier_name DESC NULLS LAST,
            airport_name DESC NULLS LAST, arr_flights DESC NULLS LAST, arr_del15 DESC NULLS LAST,
            carrier_ct DESC NULLS LAST, weather_ct DESC NULLS LAST, nas_ct DESC NULLS LAST,
            security_ct DESC NULLS LAST, late_aircraft_ct DESC NULLS LAST, arr_cancelled DESC NULLS LAST,
            arr_diverted DESC NULLS LAST, arr_delay DESC NULLS LAST, carrier_delay DESC NULLS LAST,
            weather_delay DESC NULLS LAST, nas_delay DESC NULLS LAST, security_delay DESC NULLS LAST,
            late_aircraft_delay DESC NULLS LAST) AS pick
    FROM (SELECT * REPLACE (upper(trim(carrier, ' ')) AS carrier, upper(trim(airport, ' ')) AS airport)
          FROM arrival_stats)
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL
)
WHERE pick = 1
