SELECT zipcode, CAST(count(*) AS INTEGER) AS n_parts, list(rings ORDER BY object_id) AS parts
FROM zip_areas
GROUP BY zipcode
