-- Average: the five column sums added up over sum(arr_del15), half away from zero.
SELECT year,
    sum(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay) AS total_delay_minutes,
    sum(carrier_ct + weather_ct + nas_ct + security_ct + late_aircraft_ct) AS total_delayed_flights,
    round((sum(carrier_delay) + sum(weather_delay) + sum(nas_delay) + sum(security_delay)
           + sum(late_aircraft_delay)) / NULLIF(sum(arr_del15), 0), 2) AS average_delay_per_delayed_flight
FROM facts
WHERE year >= 2000
GROUP BY year
ORDER BY year
