SELECT 'licences' AS dataset, zip, count(*) AS n FROM clean_licences WHERE zip = '10001' GROUP BY zip
