-- uses: responses
SELECT request_seq, position, record ->> '$.id' AS country FROM records WHERE source = 'wb_countries'
