SELECT DISTINCT airport, airport_name FROM enriched
