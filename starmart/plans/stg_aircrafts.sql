-- Aircraft reference rows, key first.
SELECT aircraft_id, aircraft_name, aircraft_iata, aircraft_icao FROM aircrafts
