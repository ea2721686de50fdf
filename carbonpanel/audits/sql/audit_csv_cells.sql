-- uses: uploads
WITH measures AS (SELECT upload_id, unnest(names) AS name FROM uploads WHERE is_current AND readable),
commonest AS (
    SELECT upload_id, name, text AS top_bad_text
    FROM named_cells
    WHERE text IS NOT NULL AND number IS NULL
    GROUP BY upload_id, name, text
    QUALIFY row_number() OVER (PARTITION BY upload_id, name ORDER BY count(*) DESC, text) = 1
)
SELECT upload_id, name AS measure, count(number) AS n_numbers, count(line_id) - count(text) AS n_empty,
       count(text) - count(number) AS n_bad, top_bad_text
FROM measures LEFT JOIN named_cells USING (upload_id, name) LEFT JOIN commonest USING (upload_id, name)
WHERE name NOT IN ('country', 'year')
GROUP BY ALL
