-- uses: uploads
WITH keys AS (
    SELECT 'indicators' AS dataset, country, year, count(*) AS n FROM processed_indicators GROUP BY ALL
    UNION ALL
    SELECT 'emissions', country, year, count(*) FROM processed_emissions GROUP BY ALL
    UNION ALL
    SELECT 'combined', country, year, count(*) FROM combined GROUP BY ALL
),
counts AS (
    SELECT dataset, coalesce(sum(n), 0)::BIGINT AS n_rows,
           coalesce(sum(n) FILTER (country IS NULL), 0)::BIGINT AS null_key,
           count(*) FILTER (country IS NOT NULL AND n > 1) AS duplicate_key
    FROM (SELECT unnest(['indicators', 'emissions', 'combined']) AS dataset) LEFT JOIN keys USING (dataset)
    GROUP BY dataset
)
SELECT dataset, check_name, n_rows, failures, failures = 0 AS passed
FROM counts UNPIVOT (failures FOR check_name IN (null_key, duplicate_key))
