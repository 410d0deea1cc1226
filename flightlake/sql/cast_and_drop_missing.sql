SELECT * REPLACE (TRY_CAST(trunc(arr_flights) AS INTEGER) AS arr_flights)
FROM arrival_stats
WHERE TRY_CAST(trunc(arr_flights) AS INTEGER) IS NOT NULL
