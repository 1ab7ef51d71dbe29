SELECT g.direction, g.airport, coalesce(c.n_days, 0) AS n_days, c.slope, c.intercept, c.r2
FROM (SELECT d AS direction, a AS airport FROM (VALUES ('pickup'), ('dropoff')) x(d), (VALUES ('EWR'), ('JFK'), ('LGA')) y(a)) g
LEFT JOIN (
  SELECT direction, airport, count(*) AS n_days,
         CASE WHEN regr_sxx(trips, flights) <> 0 THEN regr_sxy(trips, flights) / regr_sxx(trips, flights) END AS slope,
         regr_avgy(trips, flights) - (CASE WHEN regr_sxx(trips, flights) <> 0 THEN regr_sxy(trips, flights) / regr_sxx(trips, flights) END) * regr_avgx(trips, flights) AS intercept,
         CASE WHEN regr_sxx(trips, flights) <> 0 AND regr_syy(trips, flights) <> 0
              THEN least(1.0, regr_sxy(trips, flights) * regr_sxy(trips, flights) / (regr_sxx(trips, flights) * regr_syy(trips, flights))) END AS r2
  FROM (
    SELECT 'pickup' AS direction, airport, flights, trips FROM pickups_vs_arrivals
    UNION ALL SELECT 'dropoff', airport, flights, trips FROM dropoffs_vs_departures
  ) t
  GROUP BY direction, airport
) c ON g.direction = c.direction AND g.airport = c.airport
