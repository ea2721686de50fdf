-- uses: responses
SELECT request_seq, position, metric, source, year, country, value
FROM decoded
WHERE source = 'emissions' OR country <> '' AND value IS NOT NULL
