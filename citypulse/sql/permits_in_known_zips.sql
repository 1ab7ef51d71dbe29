SELECT zip, count(*) AS n
FROM enrich_permits_with_zips
WHERE zip IN (SELECT zipcode FROM zip_areas)
GROUP BY zip
