-- uses: uploads
SELECT line_id, IF(len(cells) < len(names), 'too_few_cells', 'too_many_cells') AS reason, upload_id
FROM data_rows
WHERE is_current AND readable AND len(cells) <> len(names)
UNION
SELECT line_id, CASE name WHEN 'country' THEN 'no_country' WHEN 'year' THEN 'wrong_year' ELSE 'bad_number' END,
       upload_id
FROM named_cells JOIN uploads USING (upload_id)
WHERE is_current
  AND CASE name WHEN 'country' THEN text IS NULL
                WHEN 'year' THEN number IS DISTINCT FROM file_year
                ELSE text IS NOT NULL AND number IS NULL END
