-- uses: uploads
WITH successions AS (
    SELECT upload_id, file_year AS year, lag(upload_id) OVER (PARTITION BY path ORDER BY upload_id) AS earlier
    FROM uploads
    WHERE source = 'emissions' AND readable
    QUALIFY earlier IS NOT NULL
),
sums AS (
    SELECT upload_id AS summed, country, sum(total) AS total FROM typed_rows WHERE country IS NOT NULL GROUP BY ALL
),
older AS (SELECT upload_id, country, year, total, true AS present FROM successions JOIN sums ON summed = earlier),
newer AS (SELECT upload_id, country, year, total, true AS present FROM successions JOIN sums ON summed = upload_id)
SELECT upload_id, country, year,
       CASE WHEN older.present IS NULL THEN 'added' WHEN newer.present IS NULL THEN 'removed'
            ELSE 'changed' END AS change,
       older.total AS old_total, newer.total AS new_total
FROM older FULL JOIN newer USING (upload_id, country, year)
WHERE change <> 'changed' OR (old_total IS NULL) <> (new_total IS NULL)
   OR abs(old_total - new_total) > 1e-9 * greatest(abs(old_total), abs(new_total))
