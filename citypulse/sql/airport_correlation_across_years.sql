SELECT g.direction, g.month, g.airport, coalesce(c.n_years, 0) AS n_years,
       coalesce(c.trip_corr, 0.0) AS trip_corr, coalesce(c.passenger_corr, 0.0) AS passenger_corr
FROM (SELECT d AS direction, month, airport FROM (VALUES ('pickup'), ('dropoff')) x(d), _month_airport_grid) g
LEFT JOIN (
  SELECT direction, month, CASE zone WHEN 1 THEN 'EWR' WHEN 132 THEN 'JFK' WHEN 138 THEN 'LGA' END AS airport,
         count(*) AS n_years,
         CASE WHEN regr_sxx(trips, flights) * regr_syy(trips, flights) > 0
              THEN greatest(-1.0, least(1.0, regr_sxy(trips, flights) / sqrt(regr_sxx(trips, flights) * regr_syy(trips, flights)))) END AS trip_corr,
         CASE WHEN regr_sxx(passengers, flights) * regr_syy(passengers, flights) > 0
              THEN greatest(-1.0, least(1.0, regr_sxy(passengers, flights) / sqrt(regr_sxx(passengers, flights) * regr_syy(passengers, flights)))) END AS passenger_corr
  FROM monthly_trips_vs_flights
  GROUP BY direction, month, zone
) c ON g.direction = c.direction AND g.month = c.month AND g.airport = c.airport
