-- uses: uploads
SELECT path, country, upload_id, file_year AS year, sum(co2) AS co2, sum(ch4) AS ch4, sum(n2o) AS n2o,
       sum(co2e_100yr) AS co2e_100yr, sum(co2e_20yr) AS co2e_20yr, sum(total) AS total, sum(energy) AS energy
FROM typed_rows
WHERE source = 'emissions' AND is_current AND problem IS NULL
GROUP BY ALL
