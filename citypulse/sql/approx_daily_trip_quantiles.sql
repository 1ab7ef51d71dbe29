SELECT zone, count(*) AS n_days,
       CAST(list_sort(list(trips))[CAST(ceil(0.5 * count(*)) AS BIGINT)] AS BIGINT) AS p50,
       CAST(list_sort(list(trips))[CAST(ceil(0.9 * count(*)) AS BIGINT)] AS BIGINT) AS p90
FROM airport_pickups_daily
GROUP BY zone
