SELECT t.direction, t.year, t.month, t.zone, t.trips, p.total AS passengers, f.total AS flights
FROM (
  SELECT 'pickup' AS direction, year, month, zone, total AS trips FROM airport_monthly_totals WHERE measure = 'pickup_trips'
  UNION ALL
  SELECT 'dropoff', year, month, zone, total FROM airport_monthly_totals WHERE measure = 'dropoff_trips'
) t
JOIN airport_monthly_totals p
  ON p.measure = t.direction || '_passengers' AND p.year = t.year AND p.month = t.month AND p.zone = t.zone
JOIN airport_monthly_totals f
  ON f.measure = CASE t.direction WHEN 'pickup' THEN 'arrival_flights' ELSE 'departure_flights' END
 AND f.year = t.year AND f.month = t.month AND f.zone = t.zone
