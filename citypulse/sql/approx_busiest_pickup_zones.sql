SELECT pu_zone AS zone, count(*) AS est_pickups
FROM clean_taxi_trips
GROUP BY pu_zone
ORDER BY est_pickups DESC, zone ASC
LIMIT 20
