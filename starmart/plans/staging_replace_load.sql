-- The landed stays of one run's extract.
SELECT * FROM hotel_bookings WHERE extract_date = DATE '2024-02-12'
