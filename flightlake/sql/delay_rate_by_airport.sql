SELECT airport_name,
    CAST(sum(arr_del15) AS BIGINT) AS delayed_flights,
    CAST(sum(arr_flights) AS BIGINT) AS total_flights,
    100.0 * sum(arr_del15) / NULLIF(sum(arr_flights), 0) AS delay_percentage
FROM facts
GROUP BY airport_name
ORDER BY delay_percentage DESC NULLS LAST, airport_name
