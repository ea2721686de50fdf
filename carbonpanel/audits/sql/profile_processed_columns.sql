-- uses: uploads
WITH yearly_names AS (
    SELECT DISTINCT file_year, unnest(names) AS name
    FROM uploads
    WHERE source = 'indicators' AND is_current AND readable
),
stored AS (
    SELECT 'indicators' AS dataset, file_year AS year, name AS measure, number
    FROM typed_rows JOIN yearly_names USING (file_year) LEFT JOIN named_cells USING (line_id, name)
    WHERE source = 'indicators' AND is_current AND name NOT IN ('country', 'year')
    UNION ALL
    SELECT 'emissions', year, measure, number
    FROM processed_emissions
    UNPIVOT INCLUDE NULLS (number FOR measure IN (co2, ch4, n2o, co2e_100yr, co2e_20yr, total, energy))
)
SELECT dataset, year, measure, count(*) AS n_rows, count(*) - count(number) AS n_null,
       min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
FROM stored
GROUP BY ALL
