SELECT * FROM (
  WITH hours AS (
    SELECT unnest(generate_series(TIMESTAMP '2015-01-01 00:00:00', TIMESTAMP '2020-12-31 23:00:00', INTERVAL 1 HOUR)) AS hour
  ), landed AS (
    SELECT trim(dest) AS airport,
           CAST(try_strptime(fl_date, '%Y-%m-%d') AS DATE)
             + to_hours(CAST(left(crs_arr_time, 2) AS INTEGER) + CASE WHEN crs_arr_time < crs_dep_time THEN 24 ELSE 0 END) AS hour,
           count(*) AS landings
    FROM flights
    WHERE regexp_full_match(crs_dep_time, '([01][0-9]|2[0-3])[0-5][0-9]')
      AND regexp_full_match(crs_arr_time, '([01][0-9]|2[0-3])[0-5][0-9]')
      AND regexp_full_match(fl_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
    GROUP BY ALL
  ), picked AS (
    SELECT pu_zone, date_trunc('hour', pickup_ts) AS hour, count(*) AS pickups FROM clean_taxi_trips GROUP BY ALL
  ), counts AS (
    SELECT a.airport, h.hour, coalesce(landings, 0) AS landings, coalesce(pickups, 0) AS pickups
    FROM hours h
    CROSS JOIN (VALUES ('EWR', 1), ('JFK', 132), ('LGA', 138)) a(airport, zone)
    LEFT JOIN landed l ON l.airport = a.airport AND l.hour = h.hour
    LEFT JOIN picked p ON p.pu_zone = a.zone AND p.hour = h.hour
  ), later AS (
    SELECT airport, CAST(lag AS INTEGER) AS lag, hour - to_hours(CAST(lag AS INTEGER)) AS hour, pickups
    FROM counts CROSS JOIN range(0, 7) r(lag)
  )
  SELECT airport, lag, count(*) AS n_hours,
         CASE WHEN stddev_pop(landings) = 0 OR stddev_pop(later.pickups) = 0 THEN 0.0 ELSE corr(landings, later.pickups) END AS corr
  FROM counts JOIN later USING (airport, hour)
  GROUP BY ALL
) q
