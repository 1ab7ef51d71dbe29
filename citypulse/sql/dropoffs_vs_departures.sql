SELECT d.day, CAST(month(d.day) AS INTEGER) AS month, d.zone, f.airport, d.trips, d.passengers, f.flights
FROM airport_dropoffs_daily d
JOIN flight_departures_daily f ON d.day = f.day AND d.zone = f.zone
