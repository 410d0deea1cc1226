SELECT CASE GROUPING(year, carrier) WHEN 0 THEN 'year_carrier' WHEN 1 THEN 'year' ELSE 'all' END AS level,
    year, carrier,
    CAST(sum(arr_del15) AS BIGINT) AS delayed_flights,
    CAST(sum(arr_flights) AS BIGINT) AS total_flights,
    100.0 * sum(arr_del15) / NULLIF(sum(arr_flights), 0) AS delay_percentage
FROM facts
GROUP BY ROLLUP (year, carrier)
