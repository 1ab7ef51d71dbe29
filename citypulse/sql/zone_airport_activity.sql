SELECT a.location_id, a.zone, a.borough, a.parts, pu.pickup_trips, pu.arrival_flights, d.dropoff_trips, d.departure_flights
FROM (SELECT location_id, first(zone) AS zone, first(borough) AS borough, list(rings ORDER BY object_id) AS parts
      FROM taxi_zones GROUP BY location_id) a
LEFT JOIN (SELECT zone, CAST(sum(trips) AS BIGINT) AS pickup_trips, CAST(sum(flights) AS BIGINT) AS arrival_flights
           FROM pickups_vs_arrivals GROUP BY zone) pu ON a.location_id = pu.zone
LEFT JOIN (SELECT zone, CAST(sum(trips) AS BIGINT) AS dropoff_trips, CAST(sum(flights) AS BIGINT) AS departure_flights
           FROM dropoffs_vs_departures GROUP BY zone) d ON a.location_id = d.zone
