SELECT query, fetched_at, status_code,
       CASE WHEN json_valid(reply) THEN TRY_CAST(json_extract(reply, '$.resourceSets[0].resources[0].point.coordinates[0]') AS DOUBLE) END AS lat,
       CASE WHEN json_valid(reply) THEN TRY_CAST(json_extract(reply, '$.resourceSets[0].resources[0].point.coordinates[1]') AS DOUBLE) END AS lon,
       CASE WHEN json_valid(reply) THEN json_extract_string(reply, '$.resourceSets[0].resources[0].address.postalCode') END AS zip,
       CASE WHEN json_valid(reply) THEN json_extract_string(reply, '$.resourceSets[0].resources[0].address.locality') END AS locality
FROM geocode_replies
