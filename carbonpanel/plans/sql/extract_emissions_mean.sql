-- uses: responses
SELECT country, year, metric AS emission_type, mean AS value
FROM reported
WHERE source = 'emissions' AND mean IS NOT NULL
