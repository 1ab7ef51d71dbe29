SELECT flight_date AS day, dest_zone AS zone,
       CASE dest_zone WHEN 1 THEN 'EWR' WHEN 132 THEN 'JFK' WHEN 138 THEN 'LGA' END AS airport,
       count(*) AS flights
FROM clean_flights
WHERE dest_zone IS NOT NULL
GROUP BY flight_date, dest_zone
