SELECT flight_date AS day, origin_zone AS zone,
       CASE origin_zone WHEN 1 THEN 'EWR' WHEN 132 THEN 'JFK' WHEN 138 THEN 'LGA' END AS airport,
       count(*) AS flights
FROM clean_flights
WHERE origin_zone IS NOT NULL
GROUP BY flight_date, origin_zone
