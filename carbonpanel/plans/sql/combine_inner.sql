-- uses: uploads
SELECT * FROM combined
