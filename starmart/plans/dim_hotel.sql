-- Type 1 hotel dimension.
SELECT hotel_id, hotel_name, hotel_address, city, country, CAST(hotel_score AS DECIMAL(3,1)) AS hotel_score FROM hotel
