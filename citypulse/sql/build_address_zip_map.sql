SELECT borough, address, zip, source
FROM (
  SELECT a.borough, a.address, g.zip AS zip, 'reply' AS source
  FROM distinct_permit_addresses a JOIN _latest_geocodes g ON a.query = g.query
  WHERE a.borough IS NOT NULL AND g.zip IS NOT NULL
  UNION ALL
  SELECT a.borough, a.address, h.zip, 'point'
  FROM distinct_permit_addresses a
  JOIN _latest_geocodes g ON a.query = g.query
  JOIN (
    SELECT query, min(shape_key) AS zip
    FROM (
      SELECT query, shape_key
      FROM (
        SELECT g.query, e.shape_key, e.object_id, e.ri, count(*) AS n
        FROM _latest_geocodes g
        JOIN _zip_edges e ON (e.y1 > g.lat) <> (e.y2 > g.lat) AND g.lon < e.x1 + (g.lat - e.y1) * e.k
        WHERE g.zip IS NULL AND g.lat IS NOT NULL AND g.lon IS NOT NULL
        GROUP BY g.query, e.shape_key, e.object_id, e.ri
      ) c
      GROUP BY query, shape_key, object_id
      HAVING bool_or(ri = 1 AND n % 2 = 1) AND NOT bool_or(ri > 1 AND n % 2 = 1)
    ) inside
    GROUP BY query
  ) h ON g.query = h.query
  WHERE a.borough IS NOT NULL AND g.zip IS NULL
) m
