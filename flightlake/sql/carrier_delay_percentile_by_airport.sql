WITH rates AS (
    SELECT airport, carrier, CAST(sum(arr_flights) AS BIGINT) AS total_flights,
        CAST(sum(coalesce(TRY_CAST(trunc(arr_del15) AS INTEGER), 0)) AS BIGINT) AS delayed_flights
    FROM silver WHERE carrier IS NOT NULL AND airport IS NOT NULL
    GROUP BY airport, carrier HAVING sum(arr_flights) > 0
)
SELECT a.airport, a.carrier, a.total_flights, a.delayed_flights,
    100.0 * a.delayed_flights / a.total_flights AS delay_percentage,
    count(*) AS carriers,
    100.0 * count(*) FILTER (b.delayed_flights * a.total_flights < a.delayed_flights * b.total_flights)
        / NULLIF(count(*) - 1, 0) AS percentile
FROM rates a JOIN rates b ON a.airport = b.airport
GROUP BY a.airport, a.carrier, a.total_flights, a.delayed_flights
