-- uses: uploads
SELECT * FROM file_sums
