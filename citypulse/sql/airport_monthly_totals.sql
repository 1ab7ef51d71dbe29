SELECT measure, CAST(year(day) AS INTEGER) AS year, CAST(month(day) AS INTEGER) AS month, zone,
       CAST(sum(value) AS BIGINT) AS total
FROM _daily_measures
GROUP BY measure, year(day), month(day), zone
