-- Type 1 airport dimension.
SELECT airport_id, airport_name, city, latitude, longitude FROM airports
