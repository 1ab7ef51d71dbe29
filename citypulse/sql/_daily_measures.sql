SELECT 'pickup_trips' AS measure, day, zone, CAST(trips AS BIGINT) AS value FROM airport_pickups_daily
UNION ALL SELECT 'pickup_passengers', day, zone, CAST(passengers AS BIGINT) FROM airport_pickups_daily
UNION ALL SELECT 'dropoff_trips', day, zone, CAST(trips AS BIGINT) FROM airport_dropoffs_daily
UNION ALL SELECT 'dropoff_passengers', day, zone, CAST(passengers AS BIGINT) FROM airport_dropoffs_daily
UNION ALL SELECT 'arrival_flights', day, zone, CAST(flights AS BIGINT) FROM flight_arrivals_daily
UNION ALL SELECT 'departure_flights', day, zone, CAST(flights AS BIGINT) FROM flight_departures_daily
