SELECT * REPLACE (
    upper(trim(carrier, ' ')) AS carrier,
    upper(trim(carrier_name, ' ')) AS carrier_name,
    upper(trim(airport_name, ' ')) AS airport_name)
FROM arrival_stats
