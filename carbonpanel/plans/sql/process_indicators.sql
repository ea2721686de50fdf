-- uses: uploads
SELECT * FROM processed_indicators
