-- The whole flight source as stored.
SELECT * FROM flight_bookings
