WITH yearly AS (
    SELECT year, carrier,
        CAST(sum(arr_del15) AS BIGINT) AS delayed_flights,
        CAST(sum(arr_flights) AS BIGINT) AS total_flights,
        100.0 * sum(arr_del15) / NULLIF(sum(arr_flights), 0) AS delay_percentage
    FROM facts WHERE year IS NOT NULL GROUP BY year, carrier
    HAVING sum(arr_flights) > 0
)
SELECT *, CAST(rank() OVER (PARTITION BY year ORDER BY delay_percentage) AS INTEGER) AS rank
FROM yearly
