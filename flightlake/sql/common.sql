-- Silver rows: repeats dropped on the 21 statistic columns, arr_flights cast by dropping
-- its fraction, month start added, three text columns trimmed of spaces and upper-cased,
-- rows with negative or missing arr_flights or arr_delay dropped.
stats_distinct AS (
    SELECT DISTINCT year, month, carrier, carrier_name, airport, airport_name,
        arr_flights, arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct,
        arr_cancelled, arr_diverted, arr_delay,
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay
    FROM arrival_stats
),
silver AS (
    SELECT year, month,
        upper(trim(carrier, ' ')) AS carrier,
        upper(trim(carrier_name, ' ')) AS carrier_name,
        airport,
        upper(trim(airport_name, ' ')) AS airport_name,
        TRY_CAST(trunc(arr_flights) AS INTEGER) AS arr_flights,
        arr_del15, carrier_ct, weather_ct, nas_ct, security_ct, late_aircraft_ct,
        arr_cancelled, arr_diverted, arr_delay,
        carrier_delay, weather_delay, nas_delay, security_delay, late_aircraft_delay,
        CASE WHEN year BETWEEN 1 AND 9999 AND month BETWEEN 1 AND 12
             THEN make_date(year, month, 1) END AS date
    FROM stats_distinct
    WHERE TRY_CAST(trunc(arr_flights) AS INTEGER) >= 0 AND arr_delay >= 0
),
silver_carriers AS (
    SELECT upper(trim(carrier, ' ')) AS carrier, upper(trim(carrier_name, ' ')) AS carrier_name
    FROM carrier_lookup
),
silver_airports AS (
    SELECT upper(trim(iso_country, ' ')) AS iso_country, upper(trim(name, ' ')) AS name,
        upper(trim(iata_code, ' ')) AS iata_code
    FROM airport_lookup
),
carrier_matches AS (SELECT DISTINCT carrier AS m_code, carrier_name AS m_name FROM silver_carriers),
airport_matches AS (SELECT DISTINCT iso_country AS m_country, name AS m_name, iata_code AS m_code FROM silver_airports),
enriched AS (
    SELECT s.year, s.month, s.carrier, coalesce(c.m_name, s.carrier_name) AS carrier_name,
        s.airport, coalesce(a.m_name, s.airport_name) AS airport_name,
        s.arr_flights, s.arr_del15, s.carrier_ct, s.weather_ct, s.nas_ct, s.security_ct, s.late_aircraft_ct,
        s.arr_cancelled, s.arr_diverted, s.arr_delay,
        s.carrier_delay, s.weather_delay, s.nas_delay, s.security_delay, s.late_aircraft_delay,
        s.date,
        CASE WHEN s.arr_delay < 15 THEN 1 ELSE 0 END AS on_time_flag,
        coalesce(s.carrier_delay, 0) + coalesce(s.weather_delay, 0) + coalesce(s.nas_delay, 0)
            + coalesce(s.security_delay, 0) + coalesce(s.late_aircraft_delay, 0) AS total_delay,
        a.m_country AS iso_country
    FROM silver s
    LEFT JOIN carrier_matches c ON s.carrier = c.m_code
    LEFT JOIN airport_matches a ON s.airport = a.m_code
),
facts AS (
    SELECT * REPLACE (
        TRY_CAST(trunc(arr_del15) AS INTEGER) AS arr_del15,
        TRY_CAST(trunc(arr_cancelled) AS INTEGER) AS arr_cancelled,
        TRY_CAST(trunc(arr_diverted) AS INTEGER) AS arr_diverted)
    FROM enriched
    WHERE carrier IS NOT NULL AND airport IS NOT NULL
),
