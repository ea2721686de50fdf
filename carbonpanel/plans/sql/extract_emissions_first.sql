-- uses: responses
SELECT * FROM first_emissions
