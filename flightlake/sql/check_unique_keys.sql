SELECT source, code, CAST(n_rows AS BIGINT) AS n_rows FROM (
    SELECT 'carrier_lookup' AS source, carrier AS code, count(*) AS n_rows
    FROM (SELECT DISTINCT * FROM silver_carriers WHERE carrier IN (SELECT carrier FROM silver))
    WHERE carrier IS NOT NULL GROUP BY carrier
    UNION ALL
    SELECT 'airport_lookup', iata_code, count(*)
    FROM (SELECT DISTINCT * FROM silver_airports WHERE iata_code IN (SELECT airport FROM silver))
    WHERE iata_code IS NOT NULL GROUP BY iata_code
    UNION ALL
    SELECT 'dim_carrier', carrier, count(*)
    FROM (SELECT DISTINCT carrier, carrier_name FROM enriched) WHERE carrier IS NOT NULL GROUP BY carrier
    UNION ALL
    SELECT 'dim_airport', airport, count(*)
    FROM (SELECT DISTINCT airport, airport_name FROM enriched) WHERE airport IS NOT NULL GROUP BY airport
)
WHERE n_rows > 1
