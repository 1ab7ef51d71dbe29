SELECT pid, min(shape_key) AS zip, CAST(count(DISTINCT shape_key) AS INTEGER) AS match_count
FROM (
  SELECT pid, shape_key
  FROM (
    SELECT p.pid, e.shape_key, e.object_id, e.ri, count(*) AS n
    FROM _ride_points p
    JOIN _zip_edges e ON (e.y1 > p.lat) <> (e.y2 > p.lat) AND p.lon < e.x1 + (p.lat - e.y1) * e.k
    GROUP BY p.pid, e.shape_key, e.object_id, e.ri
  ) c
  GROUP BY pid, shape_key, object_id
  HAVING bool_or(ri = 1 AND n % 2 = 1) AND NOT bool_or(ri > 1 AND n % 2 = 1)
) inside
GROUP BY pid
