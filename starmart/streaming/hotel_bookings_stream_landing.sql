-- Every delivered stay, copies kept.
SELECT * FROM hotel_bookings
