SELECT flight_date, origin, dest, origin_zone, dest_zone
FROM (
  SELECT
    CASE WHEN regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(fl_date, '%Y-%m-%d') AS DATE) END AS flight_date,
    trim(origin) AS origin,
    trim(dest) AS dest,
    CAST(CASE trim(origin) WHEN 'EWR' THEN 1 WHEN 'JFK' THEN 132 WHEN 'LGA' THEN 138 END AS INTEGER) AS origin_zone,
    CAST(CASE trim(dest) WHEN 'EWR' THEN 1 WHEN 'JFK' THEN 132 WHEN 'LGA' THEN 138 END AS INTEGER) AS dest_zone
  FROM flights
) t
WHERE flight_date IS NOT NULL AND (origin_zone IS NOT NULL OR dest_zone IS NOT NULL)
