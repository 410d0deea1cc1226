WITH monthly AS (
    SELECT airport, year, month, sum(arr_flights) AS n, sum(arr_del15) AS d, year * 12 + month - 1 AS m
    FROM facts WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY airport, year, month
),
rolled AS (
    SELECT airport, year, month,
        sum(n) OVER w AS flights_12m, sum(d) OVER w AS delayed_12m
    FROM monthly
    WINDOW w AS (PARTITION BY airport ORDER BY m RANGE BETWEEN 11 PRECEDING AND CURRENT ROW)
)
SELECT airport, year, month, CAST(flights_12m AS BIGINT) AS flights_12m, CAST(delayed_12m AS BIGINT) AS delayed_12m,
    100.0 * delayed_12m / NULLIF(flights_12m, 0) AS delay_percentage_12m
FROM rolled
