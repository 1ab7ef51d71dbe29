SELECT 'lyft' AS provider, pickup_ts, lat, lon
FROM (
  SELECT
    CASE WHEN regexp_full_match(nullif(trim(time_of_trip, ' "'), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}')
         THEN try_strptime(trim(time_of_trip, ' "'), '%m/%d/%Y %H:%M') END AS pickup_ts,
    CASE WHEN regexp_full_match(trim(nullif(trim(start_lat, ' "'), '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(trim(start_lat, ' "')) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(nullif(trim(start_lng, ' "'), '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(trim(start_lng, ' "')) AS DOUBLE) END AS lon
  FROM lyft_pickups
) t
WHERE pickup_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
