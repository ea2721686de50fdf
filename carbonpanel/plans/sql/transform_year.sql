-- uses: feeds
WITH indicators AS (
    SELECT country, year, arg_min(value, seq) FILTER (metric = 'SP.POP.TOTL') AS population
    FROM observations SEMI JOIN indicator_codes USING (metric)
    GROUP BY ALL
)
SELECT country, year, population, total, energy / nullif(total, 0) * 100 AS energy_percent,
       total / nullif(sum(total) OVER (), 0) AS share_of_year
FROM indicators JOIN emission_years USING (country, year)
WHERE year = 2025
