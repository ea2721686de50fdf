-- uses: responses
SELECT request_seq, position, record ->> '$.alpha3' AS country FROM records WHERE source = 'ct_countries'
