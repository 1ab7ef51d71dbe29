SELECT permit_id, kind, start_ts, end_ts, address, borough
FROM (
  SELECT
    event_id AS permit_id,
    nullif(trim(event_type, ' "'), '') AS kind,
    coalesce(
      CASE WHEN regexp_full_match(start_date_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} [AaPp][Mm]')
           THEN try_strptime(start_date_time, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match(start_date_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
           THEN try_strptime(start_date_time, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_full_match(start_date_time, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}')
           THEN try_strptime(start_date_time, '%m-%d-%Y %H:%M') END) AS start_ts,
    coalesce(
      CASE WHEN regexp_full_match(end_date_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} (0[1-9]|1[0-2]):[0-9]{2}:[0-9]{2} [AaPp][Mm]')
           THEN try_strptime(end_date_time, '%m/%d/%Y %I:%M:%S %p') END,
      CASE WHEN regexp_full_match(end_date_time, '[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}')
           THEN try_strptime(end_date_time, '%m/%d/%Y %H:%M') END,
      CASE WHEN regexp_full_match(end_date_time, '[0-9]{2}-[0-9]{2}-[0-9]{4} [0-9]{2}:[0-9]{2}')
           THEN try_strptime(end_date_time, '%m-%d-%Y %H:%M') END) AS end_ts,
    nullif(trim(regexp_replace(regexp_replace(split_part(trim(event_location, ' "'), ',', 1),
                                              '[^0-9a-zA-Z:'' ]', ' ', 'g'), ' {2,}', ' ', 'g')), '') AS address,
    nullif(trim(event_borough, ' "'), '') AS borough
  FROM (SELECT DISTINCT * FROM permits) d
) t
WHERE start_ts IS NOT NULL AND end_ts IS NOT NULL AND address IS NOT NULL
