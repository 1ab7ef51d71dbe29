SELECT CAST(dropoff_ts AS DATE) AS day, do_zone AS zone, count(*) AS trips, CAST(sum(passengers) AS BIGINT) AS passengers
FROM clean_taxi_trips
WHERE do_zone IN (1, 132, 138)
GROUP BY CAST(dropoff_ts AS DATE), do_zone
