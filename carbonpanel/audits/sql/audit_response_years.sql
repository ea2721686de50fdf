-- uses: responses
WITH dated AS (
    SELECT year, request_key AS metric, record ->> '$.date' AS date,
           CASE WHEN regexp_full_match(date, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                THEN try_cast(date AS DOUBLE) END AS number,
           CASE WHEN number BETWEEN 0 AND 9999 AND number = floor(number) THEN number::INTEGER END AS stated_year,
           request_seq
    FROM records
    WHERE source = 'indicators'
)
SELECT year, metric, stated_year, count(*) AS n_records, min(request_seq) AS first_request_seq
FROM dated
WHERE stated_year IS DISTINCT FROM year
GROUP BY ALL
