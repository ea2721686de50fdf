-- uses: uploads
WITH available AS (SELECT source, file_year FROM uploads WHERE is_current AND problem IS NULL),
span AS (SELECT unnest(range(min(file_year), max(file_year) + 1)) AS year FROM available),
sources AS (
    SELECT year,
           year IN (SELECT file_year FROM available WHERE source = 'indicators') AS has_indicators,
           year IN (SELECT file_year FROM available WHERE source = 'emissions') AS has_emissions
    FROM span
)
SELECT *,
       CASE WHEN has_indicators AND has_emissions THEN 'combine' WHEN has_indicators THEN 'indicators_only'
            WHEN has_emissions THEN 'emissions_only' ELSE 'no_data' END AS action,
       (SELECT count(*) FROM processed_indicators t WHERE t.year = sources.year) AS n_indicator_rows,
       (SELECT count(*) FROM processed_emissions t WHERE t.year = sources.year) AS n_emission_rows,
       (SELECT count(*) FROM combined t WHERE t.year = sources.year) AS n_combined_rows,
       (SELECT sum(total) FROM combined t WHERE t.year = sources.year) AS combined_total
FROM sources
