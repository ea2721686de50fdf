-- The typed feeds reduced to figures and to one row per country and year.
indicator_codes(metric) AS (
    VALUES ('SP.POP.TOTL'), ('NY.GDP.PCAP.CD'), ('SI.POV.GAPS'), ('SP.DYN.LE00.IN'), ('SE.SEC.ENRR'),
           ('SI.POV.GINI'), ('SL.UEM.TOTL.ZS')
),
observations AS (SELECT DISTINCT * FROM indicator_obs WHERE country <> '' AND isfinite(value)),
figures AS (SELECT country, year, metric, arg_max(value, seq) AS value FROM observations GROUP BY ALL),
indicator_years AS (
    SELECT country, year,
           arg_max(value, seq) FILTER (isfinite(value) AND metric = 'SP.POP.TOTL') AS population,
           arg_max(value, seq) FILTER (isfinite(value) AND metric = 'NY.GDP.PCAP.CD') AS income
    FROM indicator_obs
    GROUP BY ALL
),
emission_years AS (
    SELECT country, year,
           sum(co2) FILTER (isfinite(co2)) AS co2,
           sum(ch4) FILTER (isfinite(ch4)) AS ch4,
           sum(n2o) FILTER (isfinite(n2o)) AS n2o,
           sum(co2e_100yr) FILTER (isfinite(co2e_100yr)) AS co2e_100yr,
           sum(co2e_20yr) FILTER (isfinite(co2e_20yr)) AS co2e_20yr,
           sum(total) FILTER (isfinite(total)) AS total,
           sum(energy) FILTER (isfinite(energy)) AS energy
    FROM emission_rows
    GROUP BY ALL
),
totals AS (SELECT country, year, total FROM emission_years WHERE country <> '' AND total IS NOT NULL),
economies AS (
    SELECT * FROM totals JOIN indicator_years USING (country, year) WHERE total > 0 AND population > 0 AND income > 0
)
