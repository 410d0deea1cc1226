WITH pairs AS (
    SELECT carrier, airport,
        CAST(sum(arr_del15) AS BIGINT) AS delayed_flights,
        CAST(sum(arr_flights) AS BIGINT) AS total_flights,
        100.0 * sum(arr_del15) / NULLIF(sum(arr_flights), 0) AS delay_percentage
    FROM facts GROUP BY carrier, airport
    HAVING sum(arr_flights) >= 1000
)
SELECT carrier, CAST(rank AS INTEGER) AS rank, airport, delayed_flights, total_flights, delay_percentage FROM (
    SELECT *, row_number() OVER (PARTITION BY carrier ORDER BY delay_percentage DESC NULLS LAST, airport) AS rank
    FROM pairs)
WHERE rank <= 5
