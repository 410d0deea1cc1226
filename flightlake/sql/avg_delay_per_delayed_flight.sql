SELECT sum(arr_delay) / NULLIF(sum(arr_del15), 0) AS avg_delay_per_delayed_flight
FROM facts
WHERE arr_del15 > 0
