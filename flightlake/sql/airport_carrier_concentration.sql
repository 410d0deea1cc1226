WITH per AS (
    SELECT airport, year, carrier, sum(arr_flights) AS flights
    FROM facts WHERE year IS NOT NULL GROUP BY airport, year, carrier
),
shares AS (
    SELECT *, sum(flights) OVER (PARTITION BY airport, year) AS total,
        row_number() OVER (PARTITION BY airport, year ORDER BY flights DESC, carrier) AS pos
    FROM per
)
SELECT airport, year, count(*) AS carriers,
    sum((flights / total) * (flights / total)) AS hhi,
    max(carrier) FILTER (WHERE pos = 1) AS top_carrier
FROM shares
WHERE total > 0
GROUP BY airport, year
