SELECT p.permit_id, p.kind, p.start_ts, p.end_ts, p.address, p.borough, m.zip
FROM clean_permits p
LEFT JOIN build_address_zip_map m ON p.borough = m.borough AND p.address = m.address
