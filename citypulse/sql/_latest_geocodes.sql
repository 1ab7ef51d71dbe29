SELECT query, lat, lon, zip
FROM (
  SELECT query,
         CASE WHEN json_valid(reply) THEN TRY_CAST(json_extract(reply, '$.resourceSets[0].resources[0].point.coordinates[0]') AS DOUBLE) END AS lat,
         CASE WHEN json_valid(reply) THEN TRY_CAST(json_extract(reply, '$.resourceSets[0].resources[0].point.coordinates[1]') AS DOUBLE) END AS lon,
         CASE WHEN json_valid(reply) THEN json_extract_string(reply, '$.resourceSets[0].resources[0].address.postalCode') END AS raw_zip,
         row_number() OVER (PARTITION BY query ORDER BY fetched_at DESC) AS rn
  FROM geocode_replies
  WHERE status_code = 200 AND length(reply) > 0
) r,
LATERAL (SELECT CASE WHEN regexp_full_match(nullif(trim(raw_zip, ' "'), ''), '([0-9]{1,5})(\.0|-[0-9]{4})?')
                     THEN lpad(regexp_extract(trim(raw_zip, ' "'), '^([0-9]{1,5})', 1), 5, '0') END AS zip) z
WHERE rn = 1
