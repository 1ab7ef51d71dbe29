SELECT p.day, CAST(month(p.day) AS INTEGER) AS month, p.zone, f.airport, p.trips, p.passengers, f.flights
FROM airport_pickups_daily p
JOIN flight_arrivals_daily f ON p.day = f.day AND p.zone = f.zone
