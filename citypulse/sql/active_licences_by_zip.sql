SELECT zip, count(*) AS n FROM clean_licences WHERE status = 'Active' GROUP BY zip
