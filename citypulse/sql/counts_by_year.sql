SELECT 'permits' AS dataset, CAST(year(start_ts) AS INTEGER) AS year, count(*) AS n FROM clean_permits GROUP BY year(start_ts)
UNION ALL SELECT 'licences', CAST(year(end_date) AS INTEGER), count(*) FROM clean_licences GROUP BY year(end_date)
UNION ALL SELECT 'taxi', CAST(year(pickup_ts) AS INTEGER), count(*) FROM clean_taxi_trips GROUP BY year(pickup_ts)
UNION ALL SELECT provider, CAST(year(day) AS INTEGER), count(*) FROM enrich_rides_with_zips GROUP BY provider, year(day)
