-- Average: row-complete cause minutes over sum(arr_del15) of all the year's rows.
SELECT year,
    sum(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay) AS total_delay_minutes,
    sum(carrier_ct + weather_ct + nas_ct + security_ct + late_aircraft_ct) AS total_delayed_flights,
    round(sum(carrier_delay + weather_delay + nas_delay + security_delay + late_aircraft_delay)
          / NULLIF(sum(arr_del15), 0), 2) AS average_delay_per_delayed_flight
FROM facts
WHERE year >= 2000
GROUP BY year
ORDER BY year
