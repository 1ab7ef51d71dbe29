SELECT 'taxi' AS dataset, (SELECT count(*) FROM taxi_trips) AS rows_in, (SELECT count(*) FROM clean_taxi_trips) AS rows_out
UNION ALL SELECT 'uber', (SELECT count(*) FROM uber_pickups), (SELECT count(*) FROM clean_uber_pickups)
UNION ALL SELECT 'lyft', (SELECT count(*) FROM lyft_pickups), (SELECT count(*) FROM clean_lyft_pickups)
UNION ALL SELECT 'permits', (SELECT count(*) FROM permits), (SELECT count(*) FROM clean_permits)
UNION ALL SELECT 'licences', (SELECT count(*) FROM licences), (SELECT count(*) FROM clean_licences)
UNION ALL SELECT 'flights', (SELECT count(*) FROM flights), (SELECT count(*) FROM clean_flights)
