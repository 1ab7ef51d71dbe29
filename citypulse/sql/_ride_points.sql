SELECT row_number() OVER () AS pid, provider, pickup_ts, lat, lon
FROM (SELECT * FROM clean_uber_pickups UNION ALL SELECT * FROM clean_lyft_pickups) r
