SELECT s.location_id, n.zone, n.borough, s.pickup_trips, s.pickup_passengers, s.arrival_flights,
       s.dropoff_trips, s.dropoff_passengers, s.departure_flights
FROM (
  SELECT coalesce(pu.zone, d.zone) AS location_id, pu.pickup_trips, pu.pickup_passengers, pu.arrival_flights,
         d.dropoff_trips, d.dropoff_passengers, d.departure_flights
  FROM (SELECT zone, CAST(sum(trips) AS BIGINT) AS pickup_trips, CAST(sum(passengers) AS BIGINT) AS pickup_passengers,
               CAST(sum(flights) AS BIGINT) AS arrival_flights FROM pickups_vs_arrivals GROUP BY zone) pu
  FULL JOIN (SELECT zone, CAST(sum(trips) AS BIGINT) AS dropoff_trips, CAST(sum(passengers) AS BIGINT) AS dropoff_passengers,
                    CAST(sum(flights) AS BIGINT) AS departure_flights FROM dropoffs_vs_departures GROUP BY zone) d
    ON pu.zone = d.zone
) s
LEFT JOIN (SELECT location_id, CASE WHEN min(zone) = max(zone) THEN min(zone) END AS zone,
                  CASE WHEN min(borough) = max(borough) THEN min(borough) END AS borough
           FROM taxi_zones GROUP BY location_id) n ON s.location_id = n.location_id
