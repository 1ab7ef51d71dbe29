SELECT license_nbr, lat, lon
FROM (
  SELECT license_nbr,
         string_split(translate(location, '() ', ''), ',') AS parts
  FROM licences
) t,
LATERAL (SELECT
  CASE WHEN regexp_full_match(trim(parts[1]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[1]) AS DOUBLE) END AS lat,
  CASE WHEN regexp_full_match(trim(parts[2]), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?') THEN TRY_CAST(trim(parts[2]) AS DOUBLE) END AS lon) v
WHERE len(parts) = 2 AND lat IS NOT NULL AND lon IS NOT NULL
