SELECT airport, airport_name, year,
    CAST(sum(arr_flights) AS BIGINT) AS flights,
    CAST(sum(arr_cancelled) AS BIGINT) AS cancelled,
    CAST(sum(arr_diverted) AS BIGINT) AS diverted,
    100.0 * sum(arr_cancelled) / NULLIF(sum(arr_flights), 0) AS cancel_percentage,
    100.0 * sum(arr_diverted) / NULLIF(sum(arr_flights), 0) AS divert_percentage
FROM facts
GROUP BY airport, airport_name, year
