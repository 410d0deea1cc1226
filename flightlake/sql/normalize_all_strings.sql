SELECT upper(trim(iso_country, ' ')) AS iso_country, upper(trim(name, ' ')) AS name,
    upper(trim(iata_code, ' ')) AS iata_code
FROM airport_lookup
