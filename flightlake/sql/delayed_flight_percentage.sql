SELECT 100.0 * sum(arr_del15) / NULLIF(sum(arr_flights), 0) AS delayed_flight_percentage
FROM facts
