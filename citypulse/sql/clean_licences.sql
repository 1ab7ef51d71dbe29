SELECT license_nbr, kind, status, start_date, end_date, address, city, state, zip
FROM (
  SELECT
    nullif(trim(license_nbr, ' "'), '') AS license_nbr,
    nullif(trim(license_type, ' "'), '') AS kind,
    nullif(trim(license_status, ' "'), '') AS status,
    coalesce(
      CASE WHEN regexp_full_match(nullif(trim(license_creation_date, ' "'), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(trim(license_creation_date, ' "'), '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(nullif(trim(license_creation_date, ' "'), ''), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
           THEN CAST(try_strptime(trim(license_creation_date, ' "'), '%m-%d-%Y') AS DATE) END) AS start_date,
    coalesce(
      CASE WHEN regexp_full_match(nullif(trim(license_expiration_date, ' "'), ''), '[0-9]{2}/[0-9]{2}/[0-9]{4}')
           THEN CAST(try_strptime(trim(license_expiration_date, ' "'), '%m/%d/%Y') AS DATE) END,
      CASE WHEN regexp_full_match(nullif(trim(license_expiration_date, ' "'), ''), '[0-9]{2}-[0-9]{2}-[0-9]{4}')
           THEN CAST(try_strptime(trim(license_expiration_date, ' "'), '%m-%d-%Y') AS DATE) END) AS end_date,
    nullif(concat_ws(' ', nullif(trim(address_building, ' "'), ''), nullif(trim(address_street_name, ' "'), '')), '') AS address,
    nullif(trim(address_city, ' "'), '') AS city,
    nullif(trim(address_state, ' "'), '') AS state,
    CASE WHEN regexp_full_match(nullif(trim(address_zip, ' "'), ''), '([0-9]{1,5})(\.0|-[0-9]{4})?')
         THEN lpad(regexp_extract(trim(address_zip, ' "'), '^([0-9]{1,5})', 1), 5, '0') END AS zip
  FROM licences
) t
WHERE kind = 'Business' AND zip IS NOT NULL AND start_date IS NOT NULL AND end_date IS NOT NULL
