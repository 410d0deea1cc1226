SELECT year, month,
    CAST((year(received_at) * 12 + month(received_at)) - (year * 12 + month) AS INTEGER) AS lag_months,
    count(*) AS rows, sum(arr_flights) AS flights
FROM arrival_stats
WHERE year IS NOT NULL AND month BETWEEN 1 AND 12
GROUP BY ALL
