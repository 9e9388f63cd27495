-- Airport reference rows.
SELECT airport_id, airport_name, city, latitude, longitude FROM airports
