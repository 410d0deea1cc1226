SELECT carrier, carrier_name, year,
    CAST(sum(arr_cancelled) AS BIGINT) AS total_cancellations,
    CAST(sum(arr_diverted) AS BIGINT) AS total_diversions
FROM facts
GROUP BY carrier, carrier_name, year
ORDER BY year NULLS FIRST, carrier, carrier_name
