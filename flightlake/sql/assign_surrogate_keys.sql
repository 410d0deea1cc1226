SELECT 'carrier' AS dimension,
    CAST(row_number() OVER (ORDER BY carrier NULLS LAST, carrier_name NULLS LAST) AS BIGINT) AS id,
    carrier AS code, carrier_name AS name
FROM (SELECT DISTINCT carrier, carrier_name FROM enriched)
UNION ALL
SELECT 'airport',
    CAST(row_number() OVER (ORDER BY airport NULLS LAST, airport_name NULLS LAST) AS BIGINT),
    airport, airport_name
FROM (SELECT DISTINCT airport, airport_name FROM enriched)
