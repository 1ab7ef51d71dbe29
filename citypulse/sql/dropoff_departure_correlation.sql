SELECT g.month, g.airport, coalesce(c.n_days, 0) AS n_days,
       coalesce(c.trip_corr, 0.0) AS trip_corr, coalesce(c.passenger_corr, 0.0) AS passenger_corr
FROM _month_airport_grid g
LEFT JOIN (
  SELECT month, airport, count(*) AS n_days,
         CASE WHEN regr_sxx(trips, flights) * regr_syy(trips, flights) > 0
              THEN greatest(-1.0, least(1.0, regr_sxy(trips, flights) / sqrt(regr_sxx(trips, flights) * regr_syy(trips, flights)))) END AS trip_corr,
         CASE WHEN regr_sxx(passengers, flights) * regr_syy(passengers, flights) > 0
              THEN greatest(-1.0, least(1.0, regr_sxy(passengers, flights) / sqrt(regr_sxx(passengers, flights) * regr_syy(passengers, flights)))) END AS passenger_corr
  FROM dropoffs_vs_departures
  GROUP BY month, airport
) c ON g.month = c.month AND g.airport = c.airport
