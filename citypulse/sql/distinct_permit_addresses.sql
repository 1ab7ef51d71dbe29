SELECT borough, address, address || ',' || coalesce(borough, '') || ',USA' AS query, count(*) AS n_permits
FROM clean_permits
GROUP BY borough, address
