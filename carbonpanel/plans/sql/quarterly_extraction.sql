-- uses: responses
WITH expected AS (
    SELECT unnest(['indicators', 'emissions']) AS source, year
    FROM (SELECT DISTINCT year FROM responses WHERE source IN ('indicators', 'emissions') AND year IS NOT NULL)
),
answers AS (
    SELECT source, year, count(*) AS n_responses, count(reason) AS n_rejected
    FROM responses
    WHERE source = 'emissions' OR request_key IN (FROM configured_codes)
    GROUP BY ALL
),
files AS (
    SELECT source, year, count(DISTINCT country) AS n_rows, count(earliest) AS n_values FROM reported GROUP BY ALL
)
SELECT source, year, coalesce(n_responses, 0) AS n_responses, coalesce(n_rejected, 0) AS n_rejected,
       coalesce(n_rows, 0) AS n_rows, coalesce(n_values, 0) AS n_values, files.n_rows IS NOT NULL AS staged
FROM expected LEFT JOIN answers USING (source, year) LEFT JOIN files USING (source, year)
