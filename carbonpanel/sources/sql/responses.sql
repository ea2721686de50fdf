-- Saved responses with the reason to reject them, their records, and the observations in those.
configured_codes(code) AS (
    VALUES ('SP.POP.TOTL'), ('NY.GDP.PCAP.CD'), ('SI.POV.GAPS'), ('SP.DYN.LE00.IN'), ('SE.SEC.ENRR'),
           ('SI.POV.GINI'), ('SL.UEM.TOTL.ZS')
),
bodies AS (
    SELECT *,
           CASE WHEN json_valid(body) THEN body::JSON END AS document,
           CASE WHEN source IN ('indicators', 'wb_countries') THEN document -> '$[1]' ELSE document END AS record_list
    FROM api_responses
),
responses AS (
    SELECT *,
           CASE WHEN source NOT IN ('indicators', 'emissions', 'wb_countries', 'ct_countries') THEN 'bad_request'
                WHEN source IN ('indicators', 'emissions') AND (year IS NULL OR request_key IS NULL) THEN 'bad_request'
                WHEN status IS NULL THEN 'no_answer'
                WHEN status <> 200 THEN 'http_error'
                WHEN NOT coalesce(json_valid(body), false) THEN 'bad_json'
                WHEN json_type(record_list) IS DISTINCT FROM 'ARRAY' THEN 'no_record_list'
           END AS reason
    FROM bodies
),
records AS (
    SELECT request_seq, source, year, request_key,
           (generate_subscripts(items, 1) - 1)::INTEGER AS position, unnest(items) AS record
    FROM (SELECT *, json_extract(record_list, '$[*]') AS items FROM responses WHERE reason IS NULL)
),
entries AS (
    SELECT request_seq, position, source, year,
           record ->> '$.countryiso3code' AS country, request_key AS metric, record ->> '$.value' AS text
    FROM records
    WHERE source = 'indicators'
    UNION ALL
    SELECT request_seq, position, source, year, record ->> '$.country',
           unnest(json_keys(record, '$.emissions')), unnest(json_extract_string(record, '$.emissions.*'))
    FROM records
    WHERE source = 'emissions'
),
decoded AS (
    SELECT * EXCLUDE (text),
           CASE WHEN regexp_full_match(text, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                 AND isfinite(try_cast(text AS DOUBLE)) THEN try_cast(text AS DOUBLE) END AS value
    FROM entries
),
reported AS (
    SELECT source, country, year, metric,
           first(value ORDER BY request_seq, position) FILTER (value IS NOT NULL) AS earliest,
           last(value ORDER BY request_seq, position) FILTER (value IS NOT NULL) AS latest,
           avg(value) AS mean
    FROM decoded
    WHERE country <> '' AND (source = 'emissions' OR value IS NOT NULL AND metric IN (FROM configured_codes))
    GROUP BY ALL
),
first_indicators AS (
    SELECT country, year,
           max(earliest) FILTER (metric = 'SP.POP.TOTL') AS sp_pop_totl,
           max(earliest) FILTER (metric = 'NY.GDP.PCAP.CD') AS ny_gdp_pcap_cd,
           max(earliest) FILTER (metric = 'SI.POV.GAPS') AS si_pov_gaps,
           max(earliest) FILTER (metric = 'SP.DYN.LE00.IN') AS sp_dyn_le00_in,
           max(earliest) FILTER (metric = 'SE.SEC.ENRR') AS se_sec_enrr,
           max(earliest) FILTER (metric = 'SI.POV.GINI') AS si_pov_gini,
           max(earliest) FILTER (metric = 'SL.UEM.TOTL.ZS') AS sl_uem_totl_zs
    FROM reported
    WHERE source = 'indicators'
    GROUP BY ALL
),
first_emissions AS (
    SELECT country, year,
           max(earliest) FILTER (metric = 'co2') AS co2,
           max(earliest) FILTER (metric = 'ch4') AS ch4,
           max(earliest) FILTER (metric = 'n2o') AS n2o,
           max(earliest) FILTER (metric = 'co2e_100yr') AS co2e_100yr,
           max(earliest) FILTER (metric = 'co2e_20yr') AS co2e_20yr,
           max(earliest) FILTER (metric = 'total') AS total,
           max(earliest) FILTER (metric = 'energy') AS energy
    FROM reported
    WHERE source = 'emissions'
    GROUP BY ALL
)
