WITH valid AS (
    SELECT year, month, upper(trim(carrier, ' ')) AS carrier, upper(trim(airport, ' ')) AS airport,
        received_at, source_file, arr_flights, arr_del15, CAST(year(received_at) AS INTEGER) AS received_year
    FROM arrival_stats
    WHERE year IS NOT NULL AND month IS NOT NULL AND carrier IS NOT NULL AND airport IS NOT NULL
        AND TRY_CAST(trunc(arr_flights) AS INTEGER) >= 0 AND arr_delay >= 0
),
reports AS (SELECT DISTINCT received_year AS as_of_year FROM valid),
known AS (
    SELECT r.as_of_year, v.*, row_number() OVER (
        PARTITION BY r.as_of_year, v.year, v.month, v.carrier, v.airport
        ORDER BY received_at DESC, source_file DESC, arr_flights DESC NULLS LAST, arr_del15 DESC NULLS LAST) AS pick
    FROM reports r JOIN valid v ON v.received_year <= r.as_of_year
),
totals AS (
    SELECT as_of_year, carrier, year, CAST(sum(TRY_CAST(trunc(arr_flights) AS INTEGER)) AS BIGINT) AS total_flights,
        CAST(sum(coalesce(TRY_CAST(trunc(arr_del15) AS INTEGER), 0)) AS BIGINT) AS delayed_flights
    FROM known WHERE pick = 1 GROUP BY as_of_year, carrier, year
)
SELECT *, 100.0 * delayed_flights / NULLIF(total_flights, 0) AS delay_percentage FROM totals
