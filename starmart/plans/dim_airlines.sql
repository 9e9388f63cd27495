-- Type 1 airline dimension.
SELECT airline_id, airline_name, country, airline_iata, airline_icao, alias FROM airlines
