SELECT year, month,
    CAST(sum(arr_del15) AS BIGINT) AS delayed_flights,
    CAST(sum(arr_flights) AS BIGINT) AS total_flights,
    100.0 * sum(arr_del15) / NULLIF(sum(arr_flights), 0) AS delay_percentage
FROM facts
WHERE carrier = 'AA'
GROUP BY year, month
ORDER BY year NULLS FIRST, month NULLS FIRST
