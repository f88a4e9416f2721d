SELECT * FROM trips UNION SELECT * FROM trip_reload
