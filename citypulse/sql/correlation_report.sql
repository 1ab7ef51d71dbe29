SELECT direction, measure, month,
       max(CASE WHEN airport = 'EWR' THEN r END) AS EWR,
       max(CASE WHEN airport = 'JFK' THEN r END) AS JFK,
       max(CASE WHEN airport = 'LGA' THEN r END) AS LGA
FROM (
  SELECT 'pickup' AS direction, 'trips' AS measure, month, airport, trip_corr AS r FROM pickup_arrival_correlation
  UNION ALL SELECT 'pickup', 'passengers', month, airport, passenger_corr FROM pickup_arrival_correlation
  UNION ALL SELECT 'dropoff', 'trips', month, airport, trip_corr FROM dropoff_departure_correlation
  UNION ALL SELECT 'dropoff', 'passengers', month, airport, passenger_corr FROM dropoff_departure_correlation
) t
GROUP BY direction, measure, month
