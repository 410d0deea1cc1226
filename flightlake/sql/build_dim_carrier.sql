SELECT DISTINCT carrier, carrier_name FROM enriched
