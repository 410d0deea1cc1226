SELECT carrier, year, count(DISTINCT airport) AS airports,
    count(DISTINCT (airport, month)) AS airport_months
FROM facts
WHERE arr_flights > 0
GROUP BY carrier, year
