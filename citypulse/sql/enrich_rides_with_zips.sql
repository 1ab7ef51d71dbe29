SELECT provider, CAST(pickup_ts AS DATE) AS day, zip, round(lat, 4) AS lat, round(lon, 4) AS lon
FROM pickup_points_to_zip
WHERE zip IS NOT NULL
