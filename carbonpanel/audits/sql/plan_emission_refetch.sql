-- uses: responses
WITH asked AS (
    SELECT year, reason, unnest(string_split(request_key, ',')) AS country
    FROM responses
    WHERE source = 'emissions' AND year IS NOT NULL
),
failed AS (
    SELECT country, year, (row_number() OVER (PARTITION BY year ORDER BY country) + 19) // 20 AS request_no
    FROM asked ANTI JOIN (FROM decoded WHERE source = 'emissions' AND value IS NOT NULL) USING (country, year)
    WHERE country <> ''
    GROUP BY country, year
    HAVING count(reason) = count(*)
)
SELECT year, request_no, string_agg(country, ',' ORDER BY country) AS request_key, count(*) AS n_countries
FROM failed
GROUP BY ALL
