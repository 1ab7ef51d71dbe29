SELECT 'taxi' AS dataset, CAST(year(pickup_ts) AS INTEGER) AS year, count(*) AS n
FROM clean_taxi_trips
WHERE year(pickup_ts) = 2018
GROUP BY year(pickup_ts)
