WITH keyed AS (
    SELECT year, month, upper(trim(carrier, ' ')) AS carrier, upper(trim(airport, ' ')) AS airport,
        received_at, arr_flights
    FROM arrival_stats
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL
),
per_time AS (
    SELECT year, month, carrier, airport, received_at, max(arr_flights) AS flights
    FROM keyed GROUP BY ALL
)
SELECT year, month, carrier, airport, count(*) AS versions,
    min(received_at) AS first_received_at, max(received_at) AS last_received_at,
    arg_max_null(flights, received_at) - arg_min_null(flights, received_at) AS flights_change
FROM per_time
GROUP BY year, month, carrier, airport
HAVING count(*) >= 2
