SELECT 'uber' AS provider, pickup_ts, lat, lon
FROM (
  SELECT
    CASE WHEN regexp_full_match(nullif(trim(date_time, ' "'), ''), '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}:[0-9]{2}')
         THEN try_strptime(trim(date_time, ' "'), '%m/%d/%Y %H:%M:%S') END AS pickup_ts,
    CASE WHEN regexp_full_match(trim(nullif(trim(lat, ' "'), '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(trim(lat, ' "')) AS DOUBLE) END AS lat,
    CASE WHEN regexp_full_match(trim(nullif(trim(lon, ' "'), '')), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
         THEN TRY_CAST(trim(trim(lon, ' "')) AS DOUBLE) END AS lon
  FROM uber_pickups
) t
WHERE pickup_ts IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
