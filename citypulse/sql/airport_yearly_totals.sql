SELECT measure, CAST(year(day) AS INTEGER) AS year, zone, CAST(sum(value) AS BIGINT) AS total
FROM _daily_measures
GROUP BY measure, year(day), zone
