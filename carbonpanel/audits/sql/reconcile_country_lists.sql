-- uses: responses
WITH codes AS (
    SELECT source, record ->> '$.id' AS country FROM records WHERE source = 'wb_countries'
    UNION ALL
    SELECT source, record ->> '$.alpha3' FROM records WHERE source = 'ct_countries'
    UNION ALL
    SELECT 'register', country FROM countries
)
SELECT country, bool_or(source = 'wb_countries') AS in_indicator_list,
       bool_or(source = 'ct_countries') AS in_emission_list, bool_or(source = 'register') AS in_register
FROM codes
WHERE country <> ''
GROUP BY country
