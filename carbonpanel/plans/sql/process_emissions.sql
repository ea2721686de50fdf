-- uses: uploads
SELECT * FROM processed_emissions
