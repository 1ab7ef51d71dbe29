SELECT CAST(pickup_ts AS DATE) AS day, pu_zone AS zone, count(*) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers
FROM clean_taxi_trips
WHERE pu_zone IN (1, 132, 138)
GROUP BY CAST(pickup_ts AS DATE), pu_zone
