SELECT table_name, column_name, value, CAST(length(value) AS INTEGER) AS length FROM (
    SELECT DISTINCT 'dim_carrier' AS table_name, 'carrier' AS column_name, carrier AS value, 50 AS width FROM enriched
    UNION ALL SELECT DISTINCT 'dim_carrier', 'carrier_name', carrier_name, 50 FROM enriched
    UNION ALL SELECT DISTINCT 'dim_airport', 'airport', airport, 50 FROM enriched
    UNION ALL SELECT DISTINCT 'dim_airport', 'airport_name', airport_name, 255 FROM enriched
)
WHERE length(value) > width
