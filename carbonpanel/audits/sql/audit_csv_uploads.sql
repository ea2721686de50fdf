-- uses: uploads
SELECT upload_id, file_year, is_current, array_to_string(names, ',') AS column_names,
       (SELECT count(*) FROM data_rows WHERE data_rows.upload_id = uploads.upload_id) AS n_rows, problem
FROM uploads
