SELECT 'permits' AS dataset, CAST(start_ts AS DATE) AS day, count(*) AS n FROM clean_permits GROUP BY CAST(start_ts AS DATE)
UNION ALL
SELECT 'taxi', CAST(pickup_ts AS DATE), count(*) FROM clean_taxi_trips GROUP BY CAST(pickup_ts AS DATE)
