SELECT location_id AS shape_key, object_id, ri, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
       (b.x - a.x) / (b.y - a.y) AS k
FROM (
  SELECT location_id, object_id, ri, ring[i] AS a, ring[(i % len(ring)) + 1] AS b
  FROM (
    SELECT location_id, object_id, ri, rings[ri] AS ring, unnest(generate_series(1, len(rings[ri]))) AS i
    FROM (SELECT location_id, object_id, rings, unnest(generate_series(1, len(rings))) AS ri
          FROM taxi_zones WHERE location_id IN (1, 132, 138)) r
  ) e
) s
WHERE a.y <> b.y
