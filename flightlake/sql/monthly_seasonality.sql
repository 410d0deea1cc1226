SELECT month,
    CAST(sum(arr_del15) AS BIGINT) AS delayed_flights,
    CAST(sum(arr_flights) AS BIGINT) AS total_flights,
    100.0 * sum(arr_del15) / NULLIF(sum(arr_flights), 0) AS delay_percentage,
    CAST(sum(arr_cancelled) AS BIGINT) AS cancelled,
    100.0 * sum(arr_cancelled) / NULLIF(sum(arr_flights), 0) AS cancel_percentage
FROM facts
WHERE month BETWEEN 1 AND 12
GROUP BY month
