SELECT r.provider, r.pickup_ts, r.lat, r.lon, z.zip
FROM (
  SELECT provider, pickup_ts, round(lat, 4) AS lat, round(lon, 4) AS lon FROM _ride_points
) r
JOIN (
  SELECT lat, lon, min(shape_key) AS zip
  FROM (
    SELECT lat, lon, shape_key
    FROM (
      SELECT p.lat, p.lon, e.shape_key, e.object_id, e.ri, count(*) AS n
      FROM (SELECT DISTINCT round(lat, 4) AS lat, round(lon, 4) AS lon FROM _ride_points) p
      JOIN _zip_edges e ON (e.y1 > p.lat) <> (e.y2 > p.lat) AND p.lon < e.x1 + (p.lat - e.y1) * e.k
      GROUP BY p.lat, p.lon, e.shape_key, e.object_id, e.ri
    ) c
    GROUP BY lat, lon, shape_key, object_id
    HAVING bool_or(ri = 1 AND n % 2 = 1) AND NOT bool_or(ri > 1 AND n % 2 = 1)
  ) inside
  GROUP BY lat, lon
) z ON r.lat = z.lat AND r.lon = z.lon
