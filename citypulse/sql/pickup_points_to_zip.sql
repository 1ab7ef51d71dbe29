SELECT p.provider, p.pickup_ts, p.lat, p.lon, h.zip, coalesce(h.match_count, 0) AS match_count
FROM _ride_points p
LEFT JOIN _ride_zip_hits h ON p.pid = h.pid
