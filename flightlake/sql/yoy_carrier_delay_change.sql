WITH yearly AS (
    SELECT carrier, year, 100.0 * sum(arr_del15) / NULLIF(sum(arr_flights), 0) AS delay_percentage
    FROM facts WHERE year IS NOT NULL GROUP BY carrier, year
)
SELECT y.carrier, y.year, y.delay_percentage, p.delay_percentage AS prev_percentage,
    y.delay_percentage - p.delay_percentage AS change
FROM yearly y LEFT JOIN yearly p ON p.carrier = y.carrier AND p.year = y.year - 1
