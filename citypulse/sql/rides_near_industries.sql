SELECT * FROM (
  WITH businesses AS (
    SELECT nullif(trim(l.industry, ' "'), '') AS industry, c.start_date, c.end_date,
           CAST(p.lat AS DECIMAL(18, 6)) AS lat, CAST(p.lon AS DECIMAL(18, 6)) AS lon
    FROM clean_licences c JOIN parse_licence_points p USING (license_nbr) JOIN licences l USING (license_nbr)
  ), rides AS MATERIALIZED (
    SELECT pid, CAST(pickup_ts AS DATE) AS day, CAST(lat AS DECIMAL(18, 6)) AS lat, CAST(lon AS DECIMAL(18, 6)) AS lon
    FROM _ride_points
  ), near AS (
    SELECT b.industry, count(DISTINCT r.pid) AS rides
    FROM businesses b JOIN rides r
      ON r.day BETWEEN b.start_date AND b.end_date AND abs(r.lat - b.lat) <= 0.002 AND abs(r.lon - b.lon) <= 0.002
    GROUP BY b.industry
  )
  SELECT b.industry, count(*) AS businesses, coalesce(any_value(n.rides), 0) AS rides,
         coalesce(any_value(n.rides), 0) / (SELECT count(*) FROM rides) AS ride_share
  FROM businesses b LEFT JOIN near n ON n.industry IS NOT DISTINCT FROM b.industry
  GROUP BY b.industry
) q
