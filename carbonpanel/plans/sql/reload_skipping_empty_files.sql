-- uses: uploads
SELECT path, country, upload_id, file_year AS year, count(*) AS n_rows
FROM typed_rows
WHERE upload_id IN (SELECT max(upload_id) FROM typed_rows GROUP BY path)
GROUP BY ALL
