WITH monthly AS (
    SELECT airport, year, month, sum(arr_cancelled) / sum(arr_flights) AS cancel_rate
    FROM facts WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
    GROUP BY airport, year, month
    HAVING sum(arr_flights) > 0
),
stats AS (
    SELECT airport, count(*) AS months, avg(cancel_rate) AS mean, stddev_pop(cancel_rate) AS sd
    FROM monthly GROUP BY airport
)
SELECT m.airport, m.year, m.month, m.cancel_rate, (m.cancel_rate - s.mean) / s.sd AS z
FROM monthly m JOIN stats s USING (airport)
WHERE s.months >= 12 AND s.sd > 0 AND (m.cancel_rate - s.mean) / s.sd > 3
