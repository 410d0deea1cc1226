SELECT year, month, carrier, airport, source_file, received_at, count_gap, minutes_gap FROM (
    SELECT *,
        carrier_ct + weather_ct + nas_ct + security_ct + late_aircraft_ct - arr_del15 AS count_gap,
        carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay - arr_delay AS minutes_gap
    FROM arrival_stats
)
WHERE abs(count_gap) > 0.05 OR abs(minutes_gap) > 0.5
