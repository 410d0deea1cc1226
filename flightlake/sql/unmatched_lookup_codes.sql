SELECT 'carrier' AS kind, carrier AS code, count(*) AS rows, CAST(sum(arr_flights) AS BIGINT) AS flights
FROM silver
WHERE carrier IS NOT NULL AND carrier NOT IN (SELECT carrier FROM silver_carriers WHERE carrier IS NOT NULL)
GROUP BY carrier
UNION ALL
SELECT 'airport', airport, count(*), CAST(sum(arr_flights) AS BIGINT)
FROM silver
WHERE airport IS NOT NULL AND airport NOT IN (SELECT iata_code FROM silver_airports WHERE iata_code IS NOT NULL)
GROUP BY airport
