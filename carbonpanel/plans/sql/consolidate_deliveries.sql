-- uses: uploads
-- uses: responses
-- uses: feeds
WITH measures(metric) AS (VALUES ('co2'), ('ch4'), ('n2o'), ('co2e_100yr'), ('co2e_20yr'), ('total'), ('energy')),
offers AS (
    SELECT country, file_year AS year, metric, arg_min(number, line_id) AS value, 1 AS rank
    FROM typed_rows JOIN named_cells USING (line_id) JOIN indicator_codes ON name = replace(lower(metric), '.', '_')
    WHERE source = 'indicators' AND is_current AND number IS NOT NULL
    GROUP BY country, file_year, metric
    UNION ALL
    SELECT country, year, metric, value, 1
    FROM processed_emissions UNPIVOT (value FOR metric IN (co2, ch4, n2o, co2e_100yr, co2e_20yr, total, energy))
    UNION ALL
    SELECT country, year, metric, earliest, 2 FROM reported WHERE source = 'indicators' OR metric IN (FROM measures)
    UNION ALL
    SELECT country, year, metric, value, 3 FROM figures JOIN indicator_codes USING (metric)
    UNION ALL
    SELECT country, year, metric, value, 3
    FROM emission_years UNPIVOT (value FOR metric IN (co2, ch4, n2o, co2e_100yr, co2e_20yr, total, energy))
)
SELECT country, year, metric, arg_min(value, rank) AS value, ['files', 'responses', 'feed'][min(rank)] AS origin,
       count(*)::INTEGER AS n_offers
FROM offers
WHERE country <> '' AND value IS NOT NULL
GROUP BY ALL
