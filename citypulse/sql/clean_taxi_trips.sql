SELECT vendor_id, pickup_ts, dropoff_ts, passengers, pu_zone, do_zone
FROM (
  SELECT
    CASE WHEN regexp_full_match(trim(vendor_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(vendor_id) AS INTEGER) END AS vendor_id,
    coalesce(
      CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} (0?[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} [AaPp][Mm]')
           THEN try_strptime(pickup_datetime, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match(pickup_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(pickup_datetime, '%Y-%m-%d %H:%M:%S') END) AS pickup_ts,
    coalesce(
      CASE WHEN regexp_full_match(dropoff_datetime, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} (0?[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} [AaPp][Mm]')
           THEN try_strptime(dropoff_datetime, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match(dropoff_datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           THEN try_strptime(dropoff_datetime, '%Y-%m-%d %H:%M:%S') END) AS dropoff_ts,
    CASE WHEN regexp_full_match(trim(passenger_count), '[+-]?[0-9]+') THEN TRY_CAST(trim(passenger_count) AS INTEGER) END AS passengers,
    CASE WHEN regexp_full_match(trim(pu_location_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(pu_location_id) AS INTEGER) END AS pu_zone,
    CASE WHEN regexp_full_match(trim(do_location_id), '[+-]?[0-9]+') THEN TRY_CAST(trim(do_location_id) AS INTEGER) END AS do_zone
  FROM taxi_trips
) t
WHERE vendor_id IS NOT NULL AND pickup_ts IS NOT NULL AND dropoff_ts IS NOT NULL AND passengers IS NOT NULL
  AND pu_zone IS NOT NULL AND do_zone IS NOT NULL
  AND year(pickup_ts) BETWEEN 2015 AND 2020 AND year(dropoff_ts) BETWEEN 2015 AND 2020
