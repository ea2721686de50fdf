-- uses: responses
WITH asked AS (
    SELECT DISTINCT request_seq, year, reason AS rejection, unnest(string_split(request_key, ',')) AS country
    FROM responses
    WHERE source = 'emissions' AND year IS NOT NULL
)
SELECT country, year, count(*) AS n_requests, count(*) - count(rejection) AS n_usable,
       CASE WHEN n_usable = 0 THEN 'request_failed' ELSE 'no_data' END AS reason
FROM asked ANTI JOIN (FROM decoded WHERE source = 'emissions' AND value IS NOT NULL) USING (country, year)
WHERE country <> ''
GROUP BY country, year
