WITH per AS (
    SELECT airport, year, carrier, CAST(sum(arr_flights) AS BIGINT) AS flights
    FROM facts WHERE year IS NOT NULL GROUP BY airport, year, carrier
)
SELECT airport, year, carrier, flights,
    flights / NULLIF(sum(flights) OVER (PARTITION BY airport, year), 0) AS share
FROM per
