-- Type 1 aircraft dimension.
SELECT aircraft_id, aircraft_name, aircraft_iata, aircraft_icao FROM aircrafts
