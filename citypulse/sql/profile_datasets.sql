SELECT dataset, 'rows_raw' AS metric, '' AS key, rows_in AS value FROM clean_all_datasets
UNION ALL SELECT dataset, 'rows_clean', '', rows_out FROM clean_all_datasets
UNION ALL
SELECT CASE table_name WHEN 'taxi_trips' THEN 'taxi' WHEN 'uber_pickups' THEN 'uber' WHEN 'lyft_pickups' THEN 'lyft'
                       ELSE table_name END, 'column_raw', column_name, CAST(ordinal_position - 1 AS BIGINT)
FROM information_schema.columns
WHERE table_name IN ('taxi_trips', 'uber_pickups', 'lyft_pickups', 'permits', 'licences', 'flights')
UNION ALL
SELECT dataset, 'column_clean', name, CAST(pos AS BIGINT)
FROM (VALUES
  ('taxi', 'vendor_id', 0), ('taxi', 'pickup_ts', 1), ('taxi', 'dropoff_ts', 2), ('taxi', 'passengers', 3),
  ('taxi', 'pu_zone', 4), ('taxi', 'do_zone', 5),
  ('uber', 'provider', 0), ('uber', 'pickup_ts', 1), ('uber', 'lat', 2), ('uber', 'lon', 3),
  ('lyft', 'provider', 0), ('lyft', 'pickup_ts', 1), ('lyft', 'lat', 2), ('lyft', 'lon', 3),
  ('permits', 'permit_id', 0), ('permits', 'kind', 1), ('permits', 'start_ts', 2), ('permits', 'end_ts', 3),
  ('permits', 'address', 4), ('permits', 'borough', 5),
  ('licences', 'license_nbr', 0), ('licences', 'kind', 1), ('licences', 'status', 2), ('licences', 'start_date', 3),
  ('licences', 'end_date', 4), ('licences', 'address', 5), ('licences', 'city', 6), ('licences', 'state', 7),
  ('licences', 'zip', 8),
  ('flights', 'flight_date', 0), ('flights', 'origin', 1), ('flights', 'dest', 2), ('flights', 'origin_zone', 3),
  ('flights', 'dest_zone', 4)) c(dataset, name, pos)
UNION ALL
SELECT dataset, 'month', c || ':' || upper(strftime(t, '%B')), count(*)
FROM (
  SELECT 'taxi' AS dataset, 'pickup_ts' AS c, pickup_ts AS t FROM clean_taxi_trips
  UNION ALL SELECT 'taxi', 'dropoff_ts', dropoff_ts FROM clean_taxi_trips
  UNION ALL SELECT 'uber', 'pickup_ts', pickup_ts FROM clean_uber_pickups
  UNION ALL SELECT 'lyft', 'pickup_ts', pickup_ts FROM clean_lyft_pickups
  UNION ALL SELECT 'permits', 'start_ts', start_ts FROM clean_permits
  UNION ALL SELECT 'permits', 'end_ts', end_ts FROM clean_permits
) m
GROUP BY dataset, c, upper(strftime(t, '%B'))
UNION ALL
SELECT 'licences', 'zip', zip, count(*) FROM clean_licences GROUP BY zip
