-- uses: responses
SELECT * FROM first_indicators
