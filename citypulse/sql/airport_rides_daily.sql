SELECT p.provider, CAST(p.pickup_ts AS DATE) AS day, h.zone,
       CASE h.zone WHEN 1 THEN 'EWR' WHEN 132 THEN 'JFK' WHEN 138 THEN 'LGA' END AS airport,
       count(*) AS rides
FROM _ride_points p
JOIN (
  SELECT pid, min(shape_key) AS zone
  FROM (
    SELECT pid, shape_key
    FROM (
      SELECT p.pid, e.shape_key, e.object_id, e.ri, count(*) AS n
      FROM _ride_points p
      JOIN _airport_zone_edges e ON (e.y1 > p.lat) <> (e.y2 > p.lat) AND p.lon < e.x1 + (p.lat - e.y1) * e.k
      GROUP BY p.pid, e.shape_key, e.object_id, e.ri
    ) c
    GROUP BY pid, shape_key, object_id
    HAVING bool_or(ri = 1 AND n % 2 = 1) AND NOT bool_or(ri > 1 AND n % 2 = 1)
  ) inside
  GROUP BY pid
) h ON p.pid = h.pid
GROUP BY p.provider, CAST(p.pickup_ts AS DATE), h.zone
